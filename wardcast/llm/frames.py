"""DataFrame helpers that avoid name collisions with existing columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.sql import quote_identifier
from wardcast.session import materialize_as_parquet

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, without parsing dots as nested field access."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key that tolerates duplicate or null ids. Sorts by id, nulls last."""
    content_hash = F.xxhash64(*map(text_or_empty, content_cols))
    doc_id = column(id_col)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def first_row_per_key(
    df: DataFrame, key: Column | str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in sort order. Map-side reduction limits hot-key shuffle."""
    rank_col = unused_column_name(df, "rank")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) == 1).drop(rank_col)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join a ``(key, value)`` lookup table on ``key`` and add its value as the column ``name``.

    The join is null-safe. Wrapping the join key in a struct gives each side its own shuffle,
    which lets adaptive query execution split a skewed key.
    """
    join_key_col = unused_column_name(df, "key")
    lookup_key, value = map(column, lookup_df.columns)
    lookup_df = lookup_df.select(
        F.struct(lookup_key.alias("key")).alias(join_key_col), value.alias(name)
    )
    return (
        df.withColumn(join_key_col, F.struct(key.alias("key")))
        .join(lookup_df, join_key_col, how)
        .drop(join_key_col)
    )


def materialise_stage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
