"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Column,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    Rows are first ranked inside ``(group, bucket)`` where the bucket is a
    hash of ``spread`` (a column that varies within a group, such as the
    key being ranked), so a group with millions of candidates is cut down by
    many tasks; only ``buckets * k`` rows per group reach the final ranking.
    ``order`` must be a total order for the result to be deterministic.
    """
    groups = list(groups)
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(spread), F.lit(buckets)))
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    short = bucketed.withColumn("_local_rank", F.row_number().over(local)).filter(F.col("_local_rank") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        short.withColumn(rank_col, F.row_number().over(final))
        .filter(F.col(rank_col) <= k)
        .drop("_bucket", "_local_rank")
    )
