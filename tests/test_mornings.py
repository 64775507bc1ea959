from datetime import date, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.tables import july_timestamp
from wardcast.columns import DAY_KEY, FEED_ORDER, OCCUPANCY, UTILIZATION
from wardcast.functions.sql import array, day
from wardcast.operators.features import (
    FeatureSpec,
    NamedFeatures,
    PanelSpec,
    build_latest_inputs,
)
from wardcast.operators.keyed import latest
from wardcast.operators.mornings import RUN_DATE_PANEL, get_point_in_time_history
from wardcast.operators.series import MAX_GROUP_ROWS_SETTING
from wardcast.session import create_small_dataframe

DAYS = [date(2024, 7, n) for n in (1, 2, 4, 6)]
SPEC = FeatureSpec(
    measures=(OCCUPANCY, UTILIZATION),
    lagged=(UTILIZATION,),
    lags=(2,),
    rolled=(OCCUPANCY,),
    windows=(4,),
)
NAMED_FEATURES = NamedFeatures.among(
    [f"{OCCUPANCY}_rolling_mean_4", f"{UTILIZATION}_lag_2", "month"]
)


@pytest.fixture(scope="module")
def versions(spark):
    """Build 40 days of history with nulls, old and recent revisions, and a late-starting state."""
    reports = [("A", days_ago, None) for days_ago in range(1, 41)]
    reports += [
        ("A", days_ago, 1 + days_ago % 5) for days_ago in (*range(-6, 30, 2), 1, 1)
    ]
    reports += [("B", 0, 4), ("B", -4, 4)]
    rows = [
        {
            "row_id": n,
            "state": state,
            "date": DAYS[0] - timedelta(days=days_ago),
            "received_at": received_day and july_timestamp(received_day),
            "known_on": received_day and july_timestamp(received_day).date(),
            OCCUPANCY: n * n % 101 if n % 3 else None,
            UTILIZATION: n / 7 if n % 2 and state == "A" else None,
        }
        for n, (state, days_ago, received_day) in enumerate(reports)
    ]
    base_schema = (
        "row_id long, state string, date date, received_at timestamp, known_on date"
    )
    return create_small_dataframe(
        spark, rows, f"{base_schema}, {OCCUPANCY} double, {UTILIZATION} double"
    )


def test_truncated_history_yields_same_features_as_full_history(versions):
    exploded_df = versions.selectExpr(
        "*", f"explode({array(map(day, DAYS))}) as run_date"
    )
    known_df = exploded_df.where(
        "date < run_date and (known_on > run_date) is not true"
    )
    full_df = latest(known_df, ["run_date", *DAY_KEY], FEED_ORDER)
    full_panel = PanelSpec(RUN_DATE_PANEL.entity)

    assert (
        SPEC.rows_needed == NAMED_FEATURES.rows_needed == {OCCUPANCY: 4, UTILIZATION: 3}
    )
    truncated_df = get_point_in_time_history(versions, DAYS, SPEC.rows_needed)
    assert truncated_df.count() == 4 * len(DAYS) + 3
    assert_same_rows(
        build_latest_inputs(truncated_df, SPEC, RUN_DATE_PANEL).collect(),
        build_latest_inputs(full_df, SPEC, full_panel).collect(),
    )
    actual, expected = (
        NAMED_FEATURES.compute(df, 1, panel)
        .rows.select(*panel.key, *NAMED_FEATURES.names)
        .collect()
        for df, panel in ((truncated_df, RUN_DATE_PANEL), (full_df, full_panel))
    )
    assert_same_rows(actual, expected)


def test_history_is_unchanged_when_state_exceeds_max_group_rows(versions, setting):
    expected = get_point_in_time_history(versions, DAYS, SPEC.rows_needed).collect()
    setting(MAX_GROUP_ROWS_SETTING, "10")
    assert_same_rows(
        get_point_in_time_history(versions, DAYS, SPEC.rows_needed).collect(), expected
    )
