import json
from datetime import date
from pathlib import Path

import pytest
from tests.comparison import assert_same_rows
from tests.tables import (
    daily_row,
    entry,
    feed_row,
    july_timestamp,
    pull,
    run,
    stored_model,
)
from wardcast.columns import OCCUPANCY
from wardcast.models.boosting import BoostingConfig
from wardcast.plans import operations
from wardcast.sources.inputs import read_table
from wardcast.sources.store import Table

FAST_SETTINGS = BoostingConfig(max_trees=10, max_depth=2, patience=None)


def assert_matches_fresh_run(spark, data_dir: str, output_dir: str, fresh_dir: str):
    operations.daily_operations_run(spark, data_dir, fresh_dir)
    table_names = (
        "operations_ledger current morning_forecasts published_forecasts rejected_pulls"
    )
    for name in table_names.split():
        actual, expected = (
            Table(spark, f"{folder}/{name}").read()
            for folder in (output_dir, fresh_dir)
        )
        assert_same_rows(actual.select(expected.columns).collect(), expected.collect())
    reports = [
        sorted(path.name for path in Path(folder).glob("reports/*/*.json"))
        for folder in (output_dir, fresh_dir)
    ]
    assert reports[0] == reports[1] and len(reports[0]) == 3


def test_incremental_runs_with_late_data_match_full_recompute(
    spark, tables, out, tmp_path
):
    data_dir = tables(
        capacity_daily=[
            daily_row(n, "A", date(2024, 5, n), float(n)) for n in range(27, 30)
        ],
        registry_log=[entry(1, 1)],
        stored_models=[stored_model(1, {OCCUPANCY: 1.0})],
    )
    for n, cells in enumerate(
        [("2024-06-30", "11"), ("2024-07-01", "12"), ("2024-07-02", "?")], 1
    ):
        tables(pulls=[pull(n)], capacity_feed=[feed_row(n, n, "A", *cells)])
        ledger = sorted(operations.daily_operations_run(spark, data_dir, out).collect())

    def get_published_predictions(state: str) -> list[float]:
        df = (
            Table(spark, f"{out}/published_forecasts")
            .read()
            .where(f"state = '{state}'")
        )
        return [row.y_pred for row in df.orderBy("target_date").collect()]

    expected_outcomes = [("loaded", 7), ("loaded", 7), ("rejected", None)]
    assert [(row.outcome, row.n_forecasts) for row in ledger] == expected_outcomes
    assert [row.overall_health for row in ledger] == ["healthy", "healthy", "degraded"]
    assert get_published_predictions("A") == [
        11,
        *(12 * horizon for horizon in range(1, 8)),
    ]
    assert (
        sorted(operations.daily_operations_run(spark, data_dir, out).collect())
        == ledger
    )
    assert_matches_fresh_run(spark, data_dir, out, f"{tmp_path}/caught_up")

    # The first pull gains a row two days late, the second now fails, and the third now passes.
    late_rows = [
        (1, "B", "2024-06-30", "5"),
        (2, "C", "no date"),
        (3, "D", "2024-07-02"),
    ]
    tables(
        capacity_feed=[
            feed_row(n, *x, received_at=july_timestamp(3, 9))
            for n, x in enumerate(late_rows, 4)
        ]
    )
    ledger = sorted(operations.daily_operations_run(spark, data_dir, out).collect())
    assert [row.n_forecasts for row in ledger] == [7, None, 21]
    assert get_published_predictions("A")[:2] == [11, 22] and get_published_predictions(
        "B"
    )[:2] == [5, 10]
    assert_matches_fresh_run(spark, data_dir, out, f"{tmp_path}/with_late_rows")
