"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from tests.tables import feed_row, july_timestamp
from wardcast.columns import OCCUPANCY
from wardcast.operators.feed import snapshot_to_versions
from wardcast.operators.keyed import latest, deduplicate_mostly_unique, lookup
from wardcast.operators.mornings import RUN_DATE_PANEL, get_point_in_time_history
from wardcast.plans import backtests, features, predictions
from wardcast.plans.serving import load_serving_model
from wardcast.sources.inputs import read_table
from wardcast.streaming.serving import stream_backtest_errors, stream_prediction_health


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_training_table_uses_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_dir, capsys
):
    plan = get_query_plan(features.feature_table_build(spark, small_dir), capsys)
    assert (plan.count("Exchange"), plan.count("Sort ")) == (
        1,
        1,
    ) and "Python" not in plan


def test_latest_applies_partial_window_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 3 as key", "id")
    post_shuffle, _, pre_shuffle = get_query_plan(
        latest(df, ["key"], ["id"]), capsys
    ).partition("Exchange")
    assert "Final" in post_shuffle and re.search(
        "WindowGroupLimit .* Partial", pre_shuffle
    )


def test_lookup_against_aggregate_uses_skew_join(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) as key", "id"
    )
    joined_df = lookup(
        skewed_df,
        spark.range(50_000).selectExpr("id as key").groupBy("key").count(),
        ["key"],
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_backtests_prune_unused_columns(spark, small_dir, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_query_plan(backtests.backtest_error_trend(spark, small_dir), capsys)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "state:string,target_date:date,y_pred:double,model_version:string",
        f"row_id:bigint,state:string,date:date,{OCCUPANCY}:double",
    }


def test_date_filters_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(predictions.dead_prediction_scan(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(forecast_date,2024-06-01)" in plan


def test_model_ranking_shuffles_forecasts_only_twice(spark, small_dir, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(backtests.model_ranking(spark, small_dir), capsys)
    # Forecasts are shuffled once to deduplicate and once for the join; actuals are shuffled once.
    assert (
        plan.count("Exchange hashpartitioning(state") == 3
        and plan.count("Exchange") == 5
    )


def test_run_dates_are_exploded_after_last_shuffle(spark, small_dir, out, capsys):
    versions_df = snapshot_to_versions(read_table(spark, small_dir, "capacity_daily"))
    history_df = get_point_in_time_history(
        versions_df.selectExpr("*", "date as known_on"), [date(2024, 7, 1)]
    )
    plan = get_query_plan(
        load_serving_model(spark, small_dir, out).forecast(history_df, RUN_DATE_PANEL),
        capsys,
    )
    assert "Exchange" not in plan.partition("Generate explode")[0]


def test_non_skewed_states_are_shuffled_once_for_all_run_dates(
    spark, small_dir, capsys
):
    versions_df = snapshot_to_versions(read_table(spark, small_dir, "capacity_daily"))
    history_df = get_point_in_time_history(
        versions_df.selectExpr("*", "date as known_on"), [date(2024, 7, 1)]
    )
    assert get_query_plan(history_df, capsys).count("Exchange") == 1


@pytest.mark.parametrize("max_keys", [0, 100])
def test_deduplication_semi_joins_duplicate_keys_within_broadcast_limit(
    spark, monkeypatch, capsys, max_keys
):
    monkeypatch.setattr("wardcast.operators.keyed.MAX_BROADCAST_KEYS", max_keys)
    df = spark.range(100).selectExpr("nullif(id % 90, 0) as key", "id")
    deduplicated_df = deduplicate_mostly_unique(
        df.union(df.where("id = 50")), ["key"], ["id"]
    )
    assert ("LeftSemi" in get_query_plan(deduplicated_df, capsys)) == bool(max_keys)
    assert sorted(row.id for row in deduplicated_df.collect()) == list(range(10, 100))


def shuffled_rows_by_stage(spark) -> dict[int, int]:
    """Return the shuffle write record count for each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(150)
    )
    return {
        stage.stageId(): stage.shuffleWriteRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize("job", [stream_backtest_errors, stream_prediction_health])
def test_single_row_micro_batch_shuffles_few_rows(spark, tables, out, job):
    def make_forecast(state: int, hour: int) -> dict:
        key_fields = {
            "state": str(state),
            "target_date": date(2024, 7, 1),
            "model_version": "v1",
        }
        return {**key_fields, "y_pred": state, "written_at": july_timestamp(1, hour)}

    data_dir = tables(
        forecasts=[make_forecast(n, 6) for n in range(3000)],
        capacity_feed=[feed_row(n, 1, str(n), "2024-07-01") for n in range(3000)],
    )
    job(spark, data_dir, out)
    tables(
        forecasts=[make_forecast(1, 7)],
        capacity_feed=[feed_row(3000, 2, "299", "2024-07-01")],
    )
    last_stage = max(shuffled_rows_by_stage(spark))
    job(spark, data_dir, out)
    assert (
        sum(
            n
            for stage, n in shuffled_rows_by_stage(spark).items()
            if stage > last_stage
        )
        < 50
    )
