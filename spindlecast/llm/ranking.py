"""Distributed row numbering for groups that may be too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_shuffled_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, in a pseudo-random order determined only by `key_cols`.

    For n input rows, each group is split into sqrt(n) hash buckets. Buckets are numbered independently and then offset
    by the cumulative size of the preceding buckets, so no window partition holds much more than sqrt(n) rows. `df` is
    scanned more than once; `group_col` must not contain nulls.
    """
    bucket_width = (1 << 62) // max(math.isqrt(df.count()), 1)
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 2)
    bucketed_df = df.select(
        F.struct("*").alias("row"),
        F.col(group_col).alias("group"),
        F.struct(*key_cols).alias("identity"),
        key_hash.alias("draw"),
    ).withColumn("part", F.expr(f"draw DIV {bucket_width}"))
    running_total = F.sum("count").over(Window.partitionBy("group").orderBy("part"))
    offsets_df = (
        bucketed_df.groupBy("group", "part")
        .count()
        .select("group", "part", (running_total - F.col("count")).alias("shift"))
    )
    local_row_number = (
        F.row_number().over(
            Window.partitionBy("group", "part").orderBy("draw", "identity")
        )
        - 1
    )
    return bucketed_df.join(offsets_df, ["group", "part"]).select(
        "row.*", (F.col("shift") + local_row_number).alias(output_col)
    )
