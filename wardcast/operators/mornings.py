"""Point-in-time history per state, for forecasting multiple run dates in one batch."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from wardcast.columns import DAY_KEY, FEED_ORDER, MEASURES
from wardcast.functions.sql import array, day, derive, aliased_columns
from wardcast.operators.features import PanelSpec
from wardcast.operators.imputation import array_median, median_name
from wardcast.operators.keyed import latest
from wardcast.operators.series import split_by_group_size, build_window_spec

RUN_DATE_PANEL = PanelSpec(entity=("run_date", "state"), short=True, has_medians=True)

_ALL_ROWS = 2**30


def _collect_versions_by_state(
    versions: DataFrame, start: date, end: date, keep_cols: list[str]
) -> DataFrame:
    """Collect each state's versions and their validity intervals into an array, newest date first.

    Each date keeps at most one version per run date, so the date range bounds the array size.
    Oversized states are deduplicated to that grain before being shuffled to a single task.
    """
    clamped = derive(
        versions, known_on=f"greatest(known_on, date_add(date, 1), {day(start)})"
    )
    daily, oversized, _ = split_by_group_size(
        clamped.where(f"known_on <= {day(end)}"), ["state"]
    )
    if oversized is not None:
        daily = daily.unionByName(latest(oversized, [*DAY_KEY, "known_on"], FEED_ORDER))
    window = build_window_spec(DAY_KEY, [f"{name} desc" for name in FEED_ORDER])
    replaced_on = f"min(known_on) over ({window} rows between unbounded preceding and 1 preceding)"
    intervals = derive(daily.repartition("state"), replaced_on=replaced_on)
    valid_df = intervals.where("replaced_on is null or known_on < replaced_on")
    version = f"struct({', '.join(keep_cols)}, known_on, replaced_on)"
    return valid_df.groupBy("state").agg(
        *aliased_columns(versions=f"sort_array(collect_list({version}), false)")
    )


def get_point_in_time_history(
    versions: DataFrame,
    run_dates: Collection[date],
    lookback_rows: Mapping[str, int] = dict.fromkeys(MEASURES, _ALL_ROWS),
) -> DataFrame:
    """Return the latest version of each earlier date as of each ``run_date``.

    A version is visible from ``known_on``, or always if that is null. ``lookback_rows`` gives the
    number of most recent days needed per measure; older days are not replicated across run dates.
    If a measure's lookback contains a null, ``MEASURE_median`` holds the median of the full history
    as of that run date. Replication happens after the shuffle by state, so extra run dates do not
    increase the shuffle size.
    """
    keep_cols = ["date", "row_id", *lookback_rows]
    state_versions = _collect_versions_by_state(
        versions, min(run_dates), max(run_dates), keep_cols
    )
    exploded = derive(
        state_versions, run_date=f"explode({array(map(day, sorted(run_dates)))})"
    )
    is_current = (
        "run_date >= v.known_on and (v.replaced_on is null or run_date < v.replaced_on)"
    )
    as_of_df = derive(exploded, known=f"filter(versions, v -> {is_current})")
    medians = {
        median_name(
            name
        ): f"if(exists(slice(known, 1, {n_rows}).{name}, x -> x is null), "
        f"{array_median(f'known.{name}')}, null)"
        for name, n_rows in lookback_rows.items()
    }
    lookback_df = derive(
        as_of_df,
        medians,
        days=f"slice(known, 1, {max(lookback_rows.values(), default=1)})",
    )
    # Use inline_outer: with inline, Spark would re-evaluate the array to check whether it is empty.
    history = lookback_df.selectExpr(
        "run_date", "state", *medians, "inline_outer(days)"
    )
    return history.where("date is not null").drop("known_on", "replaced_on")
