"""Window operations on tables with one row per state and day.

Partition size is bounded by the date range, regardless of how often a state's data was resent, so
plain window functions are safe without skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.columns import HORIZONS
from wardcast.functions.sql import derive
from wardcast.operators.features import target_name
from wardcast.operators.series import (
    BoundedWindowFunction,
    lag,
    lead,
    trailing,
    build_window_spec,
)

STATE_DATE_WINDOW = build_window_spec(["state"], ["date"])

LAGS = (1, 7, 14)
WINDOWS = (7, 14, 30)

OCCUPANCY_HISTORY_FEATURES = {
    **{f"lag_{offset}": lag("occupancy", offset) for offset in LAGS},
    **{f"mean_{size}": trailing("avg", "occupancy", size) for size in WINDOWS},
}
OCCUPANCY_FEATURES = OCCUPANCY_HISTORY_FEATURES | {
    target_name(horizon): lead("occupancy", horizon) for horizon in HORIZONS
}


def add_window_columns(
    daily_df: DataFrame, columns: dict[str, BoundedWindowFunction]
) -> DataFrame:
    return derive(
        daily_df,
        {name: function.over(STATE_DATE_WINDOW) for name, function in columns.items()},
    )


def fill_missing_dates(daily_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add a row with null values and ``reported`` false per missing date in a state's range."""
    ranges_df = derive(
        daily_df,
        until=f"coalesce(date_sub(lead(date) over ({STATE_DATE_WINDOW}), 1), date)",
    )
    return derive(ranges_df, day="explode(sequence(date, until))").selectExpr(
        "state",
        "day as date",
        "day = date as reported",
        *(f"if(day = date, {name}, null) as {name}" for name in value_cols),
    )


def find_reporting_gaps(daily_df: DataFrame, value_col: str) -> DataFrame:
    """Find the maximal runs of dates in a state's range with no row or a null ``value_col``.

    Gaps are derived from consecutive non-null rows, without generating the missing dates.
    """
    numbered_df = derive(
        daily_df,
        place=f"row_number() over ({STATE_DATE_WINDOW})",
        first_date=f"first(date) over ({STATE_DATE_WINDOW})",
        is_last=f"lead(date) over ({STATE_DATE_WINDOW}) is null",
    )
    # If the last value is null, close the trailing gap as if the next day had a value.
    bounds_df = derive(
        numbered_df.where(f"{value_col} is not null or is_last"),
        place=f"place + int({value_col} is null)",
        end_date=f"if({value_col} is null, date, date_sub(date, 1))",
    )
    gaps_df = derive(
        bounds_df,
        start_date=f"coalesce(date_add(lag(date) over ({STATE_DATE_WINDOW}), 1), first_date)",
        n_rows=f"place - lag(place, 1, 0) over ({STATE_DATE_WINDOW}) - 1",
        value_before=f"lag({value_col}) over ({STATE_DATE_WINDOW})",
    )
    return gaps_df.where("start_date <= end_date").selectExpr(
        "state",
        "start_date",
        "end_date",
        "datediff(end_date, start_date) + 1 as n_days",
        "datediff(end_date, start_date) + 1 - n_rows as n_absent",
        "value_before",
        f"{value_col} as value_after",
    )


def get_window_extent(columns: dict[str, BoundedWindowFunction]) -> tuple[int, int]:
    """Return the maximum lookback and lookahead across ``columns``, in rows."""
    return max(x.before for x in columns.values()), max(
        x.after for x in columns.values()
    )


def recompute_affected_rows(
    daily_df: DataFrame, columns: dict[str, BoundedWindowFunction]
) -> DataFrame:
    """Recompute ``columns`` and return only rows that can depend on a row marked ``touched``."""
    lookback, lookahead = get_window_extent(columns)
    numbered_df = derive(daily_df, place=f"row_number() over ({STATE_DATE_WINDOW})")
    numbered_df = derive(
        numbered_df,
        first_touched="min(if(touched, place, null)) over (partition by state)",
    )
    context_df = numbered_df.where(f"place >= first_touched - {lookback + lookahead}")
    is_affected = f"max(touched) over ({STATE_DATE_WINDOW} rows between {lookback} preceding and {lookahead} following)"
    recomputed_df = derive(
        add_window_columns(context_df, columns), reached=is_affected
    ).where("reached")
    return recomputed_df.drop("place", "first_touched", "touched", "reached")
