"""Reusable DataFrame building blocks."""

from fareline.operators.measures import Measure, count_of, exact_agg, mean_of, ratio_mean_of, sum_of
from fareline.operators.topk import sorted_result, top_k

__all__ = [
    "Measure",
    "count_of",
    "exact_agg",
    "mean_of",
    "ratio_mean_of",
    "sum_of",
    "top_k",
    "sorted_result",
]
