"""Skew-resistant joins for data where one machine or plant accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.runtime import estimate_size_bytes, parse_bytes

SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts`, whose join keys may be skewed, to a lookup table with one or a few rows per key.

    A small lookup is broadcast. A larger one is replicated across `SALT_BUCKETS` buckets, and each fact row is salted
    with a hash of its `spread` columns. Nothing else is partitioned by the salt, so adaptive query execution can always
    split a bucket that is still too large. `how` is 'inner', 'left', 'semi' or 'anti'.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        facts = facts.withColumn(
            "join_salt", F.expr(f"pmod(hash({', '.join(spread)}), {SALT_BUCKETS})")
        )
        lookup = lookup.withColumn(
            "join_salt", F.expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
        )
        join_keys.append("join_salt")
    return facts.join(lookup, join_keys, how).drop("join_salt")


def replace_groups(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    spread: Sequence[str],
    touched: DataFrame | None = None,
) -> DataFrame:
    """Upsert by group: drop the `existing` rows whose key is in `touched` (default `updates`), then add `updates`."""
    replaced_keys = (updates if touched is None else touched).select(key).distinct()
    return updates.unionByName(
        lookup_join(existing, replaced_keys, [key], spread, "anti")
    )
