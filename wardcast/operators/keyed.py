"""Skew-tolerant deduplication and joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.session import materialize

MAX_BROADCAST_KEYS = 500_000

_KEY = "_key"


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last.

    Spark plans this as a window group limit, which keeps one row per key in each task before the
    shuffle, so a burst of duplicates never overloads a single reducer.
    """
    order_desc = ", ".join(f"{name} desc" for name in order_by)
    rank = f"row_number() over (partition by {', '.join(keys)} order by {order_desc}) as _rank"
    return df.selectExpr("*", rank).where("_rank = 1").drop("_rank")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe key equality.

    Adaptive query execution (AQE) only splits a skewed key across tasks if both sides come directly
    from a shuffle, which is not the case for a table just aggregated by the same keys. Packing the
    join keys into one struct guarantees that plan shape. Spark still broadcasts ``lookup_df`` if
    its runtime size is small enough.
    """
    join_key = f"struct({', '.join(keys)}) as {_KEY}"
    value_cols = [f"`{name}`" for name in lookup_df.columns if name not in keys]
    joined = df.selectExpr("*", join_key).join(
        lookup_df.selectExpr(join_key, *value_cols), _KEY, how
    )
    return joined.drop(_KEY)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough. Triggers a count."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def deduplicate_mostly_unique(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest``; if few keys have duplicates, shuffle only their full rows."""
    duplicate_keys = materialize(
        df.groupBy(*keys).count().where("count > 1").drop("count")
    )
    if duplicate_keys.count() > MAX_BROADCAST_KEYS:
        return latest(df, keys, order_by)
    unique_df, duplicates_df = (
        lookup(df, F.broadcast(duplicate_keys), keys, how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(latest(duplicates_df, keys, order_by))
