"""As-of (point-in-time) join: match each row to the record in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.functions.sql import derive
from wardcast.operators.series import Series


def join_as_of(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    row_order: Sequence[str],
    change_order: Sequence[str],
) -> DataFrame:
    """Add two struct columns from ``changes_df``: ``then``, the latest change at or before the
    row's timestamp, and ``now``, the latest change overall for its key.

    Both orderings must start with the time column and be unique within a key. Rows and changes are
    unioned into one ``Series``, which avoids the fan-out of a range join.
    """
    value_cols = [
        name for name in changes_df.columns if name not in (*keys, *change_order)
    ]
    events_df = changes_df.selectExpr(
        *keys,
        f"{change_order[0]} as {row_order[0]}",
        f"struct({', '.join([*change_order, *value_cols])}) as _change",
        "false as _is_row",
    )
    combined_df = derive(df, _is_row="true").unionByName(
        events_df, allowMissingColumns=True
    )
    order = [row_order[0], "_is_row", *row_order[1:], "_change"]
    forward_filled_df = (
        Series.of(combined_df, keys, order).running("max", {"then": "_change"}).rows
    )
    matched_df = forward_filled_df.where("_is_row").drop("_is_row", "_change")
    return matched_df.withColumnRenamed("then_total", "now")
