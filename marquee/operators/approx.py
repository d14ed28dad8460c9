"""Approximate aggregates with stated error bounds, computed in one pass.

Quantiles use Spark's Greenwald-Khanna summaries, distinct counts HyperLogLog++
sketches; both merge partial sketches across tasks, so a hot group costs one
sketch per task, not one row per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.analytics import valid_credits
from marquee.operators.lists import explode_genres


def runtime_quantiles(basics: DataFrame, fractions=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per title type: runtimes counted exactly and approximate quantiles with
    rank error about 1/accuracy of the group size."""
    runtime = F.col("runtimeMinutes")
    q = F.percentile_approx(runtime, list(fractions), accuracy)
    names = ["p" + str(round(f * 100)) for f in fractions]
    return (
        basics.where(runtime.isNotNull())
        .groupBy("titleType")
        .agg(F.count(runtime).cast("bigint").alias("n"), q.alias("q"))
        .select("titleType", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )


def distinct_people_per_genre(basics: DataFrame, principals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre, an estimate of the distinct people credited on its titles
    (relative standard deviation ``rsd``)."""
    credits = valid_credits(principals).select("tconst", "nconst")
    return (
        credits.join(explode_genres(basics), "tconst")
        .groupBy("genre")
        .agg(F.approx_count_distinct("nconst", rsd).cast("bigint").alias("people"))
    )


def heavy_hitter_people(principals: DataFrame, share: float = 0.01) -> DataFrame:
    """People holding at least ``share`` of all kept credit rows, with their
    credit counts.

    Counts are aggregated per person with map-side partial aggregation, so the
    credits are read once and a prolific person costs one partial row per task;
    the total is summed from those per-person counts.
    """
    counts = (
        valid_credits(principals)
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("approx_credits"))
    )
    total = counts.select(F.sum("approx_credits")).scalar()
    return counts.where(F.col("approx_credits") >= F.lit(share) * total).select(
        "nconst", F.col("approx_credits").cast("bigint")
    )
