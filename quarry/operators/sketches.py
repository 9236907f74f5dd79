"""Approximate quantiles with a rank-error guarantee, without sorting the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Accuracy of ``percentile_approx``: the rank error is at most N / accuracy (here 0.01% of N).
ACCURACY = 10000


def quantiles(df: DataFrame, value: Column, qs: tuple[float, ...], accuracy: int = ACCURACY) -> DataFrame:
    """``(q, value)`` for each requested ``q``; every value is one of the input values.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task and merges the summaries, so memory is
    bounded by the accuracy, not by the input size.
    """
    summary = df.agg(F.percentile_approx(value, list(qs), accuracy).alias("_vals"))
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_vals").alias("value")))
    )
