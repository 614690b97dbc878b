"""The named jobs: reports, charts, checks, quality, analytics and models."""
