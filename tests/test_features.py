import math
from datetime import date, timedelta

import pandas as pd
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.tables import daily_row, feed_row, july_timestamp, pull
from wardcast.columns import INPATIENT_USED, OCCUPANCY
from wardcast.operators.features import (
    FeatureSpec,
    NamedFeatures,
    get_feature_columns,
    build_latest_inputs,
    training_table,
)
from wardcast.plans import features
from wardcast.session import create_small_dataframe
from wardcast.sources.files import VersionedDocument
from wardcast.sources.inputs import read_table, get_schema_ddl
from wardcast.sources.store import Table


def assert_table_matches_brute_force(spark, data_dir):
    actual = (
        features.feature_table_build(spark, data_dir)
        .toArrow()
        .sort_by("row_id")
        .to_pandas()
    )
    expected = brute_force.build_training_table(data_dir).drop(
        columns="last_target_date"
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-11, atol=1e-9
    )


def test_training_table(spark, small_dir):
    assert_table_matches_brute_force(spark, small_dir)


def test_training_table_with_skewed_state(spark, awkward_dir, tiny_groups):
    assert_table_matches_brute_force(spark, awkward_dir)


def test_default_table_has_65_features(spark, small_dir):
    df = features.feature_table_build(spark, small_dir)
    assert len(get_feature_columns(df, FeatureSpec().targets)) == 65


def test_serving_features_match_training_features(spark, small_dir):
    train_df = features.feature_table_build(spark, small_dir)
    spec = NamedFeatures.among(train_df.columns)
    serving_df = spec.compute(
        read_table(spark, small_dir, "capacity_daily"), last_rows=9
    ).rows
    actual = (
        serving_df.join(train_df, "row_id", "left_semi")
        .select("row_id", *spec.names)
        .collect()
    )
    expected = train_df.where(train_df.row_id.isin([row.row_id for row in actual]))
    assert len(spec.names) == 41 and actual
    assert_same_rows(actual, expected.select("row_id", *spec.names).collect())


def test_latest_inputs_match_later_training_features(spark, tables, tiny_groups):
    rows = [
        daily_row(n, "A", date(2024, 1, 1) + timedelta(days=n), n * n % 31)
        for n in range(100)
    ]
    daily_df = read_table(spark, tables(capacity_daily=rows), "capacity_daily")
    latest_df = build_latest_inputs(daily_df.where("row_id <= 90"))
    train_df = training_table(daily_df).where("row_id = 90").select(latest_df.columns)
    assert_same_rows(latest_df.collect(), train_df.collect())


def test_target_and_horizons_are_configurable(spark, tables):
    rows = [
        daily_row(n, "A", date(2024, 1, n), **{INPATIENT_USED: 10.0 * n})
        for n in range(1, 6)
    ]
    actual = features.raw_horizon_targets(
        spark, tables(capacity_daily=rows), INPATIENT_USED, [3]
    )
    assert_same_rows(
        actual.select("row_id", f"{INPATIENT_USED}_t_plus_3").collect(),
        [(1, 40.0), (2, 50.0)],
    )


def test_new_rows_are_imputed_with_stored_medians(spark, tables, out):
    train = [
        ("A", 1.0),
        ("A", 2.0),
        ("A", 4.0),
        ("A", 10.0),
        ("B", None),
        (None, 100.0),
    ]
    rows = [
        daily_row(n, state, date(2024, 1, 1), value)
        for n, (state, value) in enumerate(train)
    ]
    features.train_only_state_impute(spark, tables(capacity_daily=rows), out)
    new_rows = [
        daily_row(0, state, date(2025, 1, 1), None) for state in ("A", "B", "C", None)
    ]
    imputed = features.apply_state_medians(
        create_small_dataframe(spark, new_rows, get_schema_ddl("capacity_daily")),
        f"{out}/state_medians",
    )
    assert dict(imputed.select("state", OCCUPANCY).collect()) == {
        "A": 3,
        "B": 0,
        "C": 4,
        None: 4,
    }


def test_preprocessing_is_stored_with_its_feature_order(spark, small_dir, out):
    actual = features.median_preprocess_fit_apply(spark, small_dir, out)
    stored = VersionedDocument(spark, f"{out}/preprocessing").read()
    assert set(stored["features"]) == {
        row.feature for row in actual.select("feature").collect()
    }
    assert stored["features"][:15] == list(stored["imputer"]["medians"])


@pytest.mark.parametrize(
    "job, table, held_out",
    [
        (features.split_last_rows, "last_rows_split", "test"),
        (features.split_global_dates, "date_split", "validation"),
    ],
)
def test_splits_are_written_to_separate_partitions(
    spark, small_dir, out, job, table, held_out
):
    sizes = dict(job(spark, small_dir, out).groupBy("split").count().collect())
    splits = Table(spark, f"{out}/{table}")
    assert sizes == {name: splits.read([name]).count() for name in ("train", held_out)}


def test_incremental_refresh_catches_up_and_matches_full_rebuild(spark, tables, out):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(182)]
    snapshot = [daily_row(n, "AB"[n % 2], days[n // 2], float(n)) for n in range(364)]
    data_dir = tables(
        capacity_daily=snapshot,
        pulls=[pull(1)],
        capacity_feed=[feed_row(1, 1, "A", "2024-07-01")],
    )
    assert features.incremental_feature_refresh(spark, data_dir, out).count() == 8

    corrections = [
        feed_row(2, 2, "B", "2024-03-01", "n/a"),
        feed_row(3, 3, "A", "2024-07-02"),
    ]
    tables(pulls=[pull(2), pull(3)], capacity_feed=corrections)
    assert features.incremental_feature_refresh(spark, data_dir, out).count() == 37 + 8
    tables(
        capacity_feed=[
            feed_row(4, 1, "B", "2024-07-01"),
            feed_row(5, 2, "C", "2021-01-01"),
        ]
    )
    features.incremental_feature_refresh(spark, data_dir, out)

    tables(pulls=[pull(4)])
    features.incremental_feature_refresh(spark, data_dir, f"{out}/rebuilt")
    refreshed, rebuilt = (
        Table(spark, f"{path}/features").read() for path in (out, f"{out}/rebuilt")
    )
    assert_same_rows(refreshed.select(rebuilt.columns).collect(), rebuilt.collect())


def test_refresh_reads_only_rows_within_lookback_window(spark, out):
    date_expr = "date_add(date'2023-01-01', int(id div 4)) as date"
    table = Table(spark, out, "trunc(date, 'month')")
    table.replace(spark.range(4 * 365).selectExpr("string(id % 4) as state", date_expr))
    start_dates = {"0": date(2024, 1, 1), "1": date(2024, 1, 1), "2": date(2023, 9, 1)}
    updates = [{"state": state, "date": start} for state, start in start_dates.items()]
    df = features._read_lookback_rows(
        table, create_small_dataframe(spark, updates, table.read().schema), 36
    )
    assert dict(df.groupBy("state").count().collect()) == {
        "0": 67,
        "1": 67,
        "2": 36 + 122,
    }


def test_custom_panel_training_set_matches_pandas(spark, tmp_path, out, tiny_groups):
    values = [None, math.nan, math.inf, *(float(n * n % 17) for n in range(40))]
    records = [
        {
            "ward": ward,
            "at": july_timestamp(1, 7 * (n // 2)),
            "no": n // 4,
            "load": values[n % 43],
        }
        for ward, size in (("big", 120), ("small", 6), (None, 9))
        for n in [*range(size), 5]
    ]
    schema = "ward string, at timestamp, no int, load float"
    create_small_dataframe(spark, records, schema).write.parquet(
        f"{tmp_path}/readings.parquet"
    )
    actual = features.custom_panel_training_set(
        spark,
        str(tmp_path),
        out,
        "readings",
        "ward",
        "at",
        "no",
        "load",
        [2],
        [3],
        [1, 4],
        5,
    )

    pdf = pd.DataFrame(records).dropna(subset="ward").replace(math.inf, math.nan)
    expected = []
    for ward, group in pdf.sort_values(
        ["at", "no", "load"], na_position="first"
    ).groupby("ward"):
        load, size = group["load"].fillna(group["load"].median()), len(group) - 4
        columns = [
            [ward] * size,
            range(1, size + 1),
            group["no"],
            load,
            group["load"].isna().astype(int),
            load.shift(2).fillna(0),
            load.rolling(3, 1).mean(),
            load.rolling(3, 1).std().fillna(0),
            group["at"].dt.weekday,
            group["at"].dt.month,
            (group["at"].dt.weekday > 4).astype(int),
            load.shift(-1),
            load.shift(-4),
            ["train"] * (size - 5 * (size > 5)) + ["test"] * 5,
        ]
        expected += zip(*columns)
    assert_same_rows(actual.collect(), expected)
    splits = Table(spark, f"{out}/panel_sets")
    assert splits.notes() == {
        "features": actual.columns[3:11],
        "targets": actual.columns[11:13],
    }
    assert splits.read(["test"]).count() == 5
