"""Small tables for the corpus tests.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n long, component string"
WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "né", "ro", "s") for b in ("n", "st", "ra", "li", "mo", "ter", "vö")]


def prose(rng: random.Random, n: int, per_line: int = 9) -> str:
    words = [rng.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n, per_line))


def odd_rows() -> list[tuple]:
    """Copies, near copies, ties, nulls, empty and long texts, and columns whose names clash."""
    rng = random.Random(5)
    base = prose(rng, 120)
    near = [" ".join(w if i != k else "edited" for i, w in enumerate(base.split(" "))) for k in (3, 30, 60)]
    texts = [base, base, *near, None, "", " \n\t ", "one", "One", "two words", prose(rng, 6000), "x" * 5000, "a  b   c \n d", "<|endoftext|> a  <|endoftext|>"]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(25)]
    rows = [(i, text, f"s{i % 4}" if i % 7 else None, i, "x") for i, text in enumerate(texts)]
    return rows + [rows[3], (None, base, "s1", 0, "x"), (None, None, None, None, None)]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
