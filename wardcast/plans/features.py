"""Model data preparation: features, targets, imputation and time-based splits."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import DAY_KEY, FEED_ORDER, HORIZONS, MEASURES, OCCUPANCY
from wardcast.functions.sql import day, derive, aliased_columns
from wardcast.operators import calendar, imputation, selection, splits
from wardcast.operators.distributions import resolve_feature_names, unpivot_features
from wardcast.operators.features import (
    LAST_TARGET_DATE,
    ROW_KEY,
    FeatureSpec,
    PanelSpec,
    build_state_histories,
    training_table,
    with_targets,
)
from wardcast.operators.feed import (
    merge_snapshot_and_feed,
    get_daily_measure,
    parse_feed_rows,
)
from wardcast.operators.keyed import broadcast_if_small
from wardcast.operators.series import trailing
from wardcast.session import (
    materialize,
    resolve_output_folder,
    collect_records,
    run_concurrently,
)
from wardcast.settings import MONITORING_START
from wardcast.sources.files import VersionedDocument
from wardcast.sources.inputs import read_table
from wardcast.sources.ledger import build_pull_filter
from wardcast.sources.store import Table, by_period


def feature_table_build(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Build the training table: by default, 65 features and the next seven rows' occupancy."""
    daily = read_table(spark, data_dir, "capacity_daily")
    return training_table(daily, spec).drop(LAST_TARGET_DATE)


def raw_horizon_targets(
    spark: SparkSession,
    data_dir: str,
    target: str = OCCUPANCY,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Add a target per horizon without imputation, dropping rows with any missing target."""
    history = build_state_histories(
        read_table(spark, data_dir, "capacity_daily"), [target]
    )
    target_names = {horizon: f"{target}_t_plus_{horizon}" for horizon in horizons}
    return with_targets(history, target, target_names).rows


def calendar_dense_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy lags and rolling means over calendar days, including unreported dates."""
    daily_occupancy = get_daily_measure(read_table(spark, data_dir, "capacity_daily"))
    window_columns = calendar.OCCUPANCY_HISTORY_FEATURES | {
        "n_known_30": trailing("count", "occupancy", 30)
    }
    dense_df = calendar.add_window_columns(
        calendar.fill_missing_dates(daily_occupancy, ["occupancy"]), window_columns
    )
    return derive(dense_df, n_known_30="int(n_known_30)")


def fit_state_medians(train_df: DataFrame, path: str) -> None:
    """Compute and save per-state medians, with overall medians as a fallback for unseen states."""
    spark = train_df.sparkSession
    state_medians, overall_medians = run_concurrently(
        spark,
        lambda: imputation.compute_group_medians(
            build_state_histories(train_df, MEASURES), MEASURES
        ),
        lambda: imputation.compute_overall_medians(train_df, MEASURES),
    )
    Table(spark, path).replace(
        state_medians, {name: overall_medians.get(name, 0.0) for name in MEASURES}
    )


def apply_state_medians(rows: DataFrame, path: str) -> DataFrame:
    """Impute missing values from the saved medians without refitting."""
    medians = Table(rows.sparkSession, path)
    return imputation.fill_with_fitted_medians(
        rows, medians.read(), ["state"], medians.notes()
    )


def train_only_state_impute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = MONITORING_START,
) -> DataFrame:
    """Impute all rows with state medians fitted before ``training_end`` to avoid data leakage."""
    daily = read_table(spark, data_dir, "capacity_daily")
    path = f"{resolve_output_folder(spark, output_dir)}/state_medians"
    fit_state_medians(daily.where(f"date < {day(training_end)}"), path)
    return apply_state_medians(daily, path)


def leak_free_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = MONITORING_START,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Build the training table, imputing with medians from the training period only.

    ``split`` is 'train' if all of a row's targets precede ``training_end``, 'test' if the row is
    dated on or after it, and 'embargo' otherwise. Data from that date on never affects training rows.
    """
    daily = read_table(spark, data_dir, "capacity_daily")
    path = f"{resolve_output_folder(spark, output_dir)}/state_medians"
    cutoff = day(training_end)
    fit_state_medians(daily.where(f"date < {cutoff}"), path)
    features_df = training_table(
        daily, spec, fill=partial(apply_state_medians, path=path)
    )
    split_expr = f"if({LAST_TARGET_DATE} < {cutoff}, 'train', if(date < {cutoff}, 'embargo', 'test'))"
    return derive(features_df, split=split_expr).drop(LAST_TARGET_DATE)


def custom_panel_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "events",
    entity: str = "user_id",
    time: str = "ts",
    tie_break: str = "event_id",
    target: str = "value",
    lags: Sequence[int] = FeatureSpec.lags,
    windows: Sequence[int] = FeatureSpec.windows,
    horizons: Sequence[int] = HORIZONS,
    test_rows: int = splits.TEST_ROWS,
) -> DataFrame:
    """Build training and test sets for forecasting one column of any panel dataset.

    NaN and infinite targets are treated as missing. The sets are written to separate partitions,
    with the feature and target names saved as table metadata.
    """
    finite_target = f"if(abs(double({target})) < double('inf'), double({target}), null)"
    source_df = spark.read.parquet(f"{data_dir}/{table}.parquet").select(
        entity,
        time,
        tie_break,
        *aliased_columns({target: finite_target}, _reported=finite_target),
    )
    panel = PanelSpec((entity,), time, (tie_break, "_reported"))
    value_columns = (target,)
    spec = FeatureSpec(
        target,
        tuple(horizons),
        value_columns,
        value_columns,
        tuple(lags),
        value_columns,
        tuple(windows),
    )
    features_df = training_table(source_df, spec, test_rows, panel, numbered=True)
    features = features_df.drop(
        *panel.key, *spec.targets, LAST_TARGET_DATE, "row_no", "split"
    ).columns
    targets = {
        f"{target}_t_plus_{horizon}": name
        for horizon, name in zip(horizons, spec.targets)
    }
    split_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/panel_sets",
        "split",
        clustered=True,
    )
    return split_table.replace(
        features_df.select(
            entity, "row_no", tie_break, *features, *aliased_columns(targets), "split"
        ),
        {"features": features, "targets": list(targets)},
    ).read()


def median_preprocess_fit_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = MONITORING_START,
) -> DataFrame:
    """Fit medians and missing indicators on training rows; return later rows' features, unpivoted."""
    daily = read_table(spark, data_dir, "capacity_daily")
    imputer = imputation.MedianImputer.fit(
        daily.where(f"date < {day(training_end)}"), MEASURES
    )
    VersionedDocument(
        spark, f"{resolve_output_folder(spark, output_dir)}/preprocessing"
    ).write({"imputer": asdict(imputer), "features": imputer.features})
    imputed_df = imputer.transform(daily.where(f"date >= {day(training_end)}"))
    long_df = resolve_feature_names(
        unpivot_features(imputed_df, imputer.features, ["row_id"]), imputer.features
    )
    return long_df.selectExpr("row_id", "feature", "value as feature_value")


def split_last_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_rows: int = splits.TEST_ROWS,
) -> DataFrame:
    """Hold out each state's last rows for testing and write the result partitioned by split."""
    history = build_state_histories(
        read_table(spark, data_dir, "capacity_daily"), MEASURES
    )
    output_root = resolve_output_folder(spark, output_dir)
    split_table = Table(
        spark, f"{output_root}/last_rows_split", "split", clustered=True
    )
    split_table.replace(splits.hold_out_last_rows(history, test_rows))
    return split_table.read().select(*ROW_KEY, "rows_from_end", "split")


def split_global_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_days: int = splits.VALIDATION_DAYS,
    test_days: int = splits.TEST_DAYS,
) -> DataFrame:
    """Split all states on the same cutoff dates, excluding the test period and incomplete rows.

    The training and validation sets are written to separate partitions.
    """
    daily = read_table(spark, data_dir, "capacity_daily")
    split_expr = "string(null)"
    if date_split := splits.DateSplit.find(daily, validation_days, test_days):
        split_expr = f"if({date_split.is_training}, 'train', if({date_split.is_validation}, 'validation', null))"
    complete_rows = derive(daily, split=split_expr).dropna(subset=["split", *MEASURES])
    split_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/date_split",
        "split",
        clustered=True,
    )
    return split_table.replace(complete_rows).read().select(*ROW_KEY, "split")


def split_by_fraction(
    spark: SparkSession,
    data_dir: str,
    train_percent: int = 70,
    validation_percent: int = 15,
) -> DataFrame:
    """Split each state's dates chronologically into training, validation and test fractions."""
    row_keys = read_table(spark, data_dir, "capacity_daily").select(*ROW_KEY).dropna()
    return splits.split_by_date_fraction(row_keys, train_percent, validation_percent)


def _read_lookback_rows(table: Table, updates: DataFrame, lookback: int) -> DataFrame:
    """Read each updated state's stored rows, including ``lookback`` rows before its first update.

    Recent partitions cover most states. Older partitions are read only for the remaining states
    and are filtered to the required rows before any shuffle.
    """
    start_dates = materialize(
        updates.groupBy("state").agg(*aliased_columns(start="min(date)"))
    )
    (median_start,) = start_dates.selectExpr("approx_percentile(start, 0.5)").first()
    if median_start is None:
        return table.read([])
    cutoff = str(date.fromordinal(max(median_start.toordinal() - 3 * lookback // 2, 1)))
    older_partitions = {name for name in table.partitions() if name < cutoff}
    recent_rows = table.read(set(table.partitions()) - older_partitions).join(
        broadcast_if_small(start_dates), "state"
    )
    covered_states = (
        recent_rows.where("date < start")
        .groupBy("state")
        .count()
        .where(f"count >= {lookback}")
    )
    uncovered_states = materialize(
        start_dates.join(covered_states, "state", "left_anti")
    )
    if uncovered_states.isEmpty():
        return recent_rows
    older_rows = table.read(older_partitions).join(
        broadcast_if_small(uncovered_states), "state"
    )
    row_number_expr = "row_number() over (partition by state order by date desc)"
    context_rows = derive(older_rows.where("date < start"), back=row_number_expr).where(
        f"back <= {lookback}"
    )
    return recent_rows.union(older_rows.where("date >= start")).union(
        context_rows.drop("back")
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored occupancy features up to the latest pull and return the recomputed rows.

    Only rows whose windows include an updated date are recomputed, and only their partitions are
    rewritten. The first run bootstraps the table as of just before the latest pull. Later runs
    also process any missed pulls and late-arriving rows.
    """
    feed = read_table(spark, data_dir, "capacity_feed")
    pulls = read_table(spark, data_dir, "pulls").select("pulled_at", "pull_id")
    pull_ids = [
        pull["pull_id"]
        for pull in collect_records(pulls.orderBy("pulled_at", "pull_id"))
    ]
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/features",
        by_period(spark, "date"),
    )
    base_columns = [*DAY_KEY, *FEED_ORDER, "occupancy"]

    def select_occupancy(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed(OCCUPANCY, "occupancy").select(*base_columns)

    (last_row_id,) = feed.selectExpr("max(row_id)").first()
    if not table.exists():
        prior_feed = feed.where(f"pull_id <> {pull_ids[-1]}") if pull_ids else feed
        daily = merge_snapshot_and_feed(
            read_table(spark, data_dir, "capacity_daily"), prior_feed, [OCCUPANCY]
        )
        initial_features = calendar.add_window_columns(
            select_occupancy(daily), calendar.OCCUPANCY_FEATURES
        )
        table.replace(
            initial_features, {"pulls": pull_ids[:-1], "last_row_id": last_row_id}
        )

    checkpoint = table.notes()
    pending_pull_ids = set(pull_ids) - set(checkpoint["pulls"]) | set(pull_ids[-1:])
    is_late = (
        "true"
        if checkpoint["last_row_id"] is None
        else f"row_id > {checkpoint['last_row_id']}"
    )
    incoming_rows = feed.where(f"{build_pull_filter(pending_pull_ids)} or {is_late}")
    updates = select_occupancy(parse_feed_rows(incoming_rows, [OCCUPANCY]))
    lookback = sum(calendar.get_window_extent(calendar.OCCUPANCY_FEATURES))
    existing_rows = _read_lookback_rows(table, updates, lookback).select(*base_columns)
    versions = derive(existing_rows, touched="false").unionByName(
        derive(updates, touched="true")
    )
    latest_version_aggs = aliased_columns(
        day=f"max(struct({', '.join(FEED_ORDER)}, occupancy))", touched="any(touched)"
    )
    daily = (
        versions.groupBy(*DAY_KEY)
        .agg(*latest_version_aggs)
        .select(*DAY_KEY, "day.*", "touched")
    )
    refreshed = materialize(
        calendar.recompute_affected_rows(daily, calendar.OCCUPANCY_FEATURES)
    )
    table.overwrite_keys(
        refreshed, DAY_KEY, {"pulls": pull_ids, "last_row_id": last_row_id}
    )
    return refreshed.drop(*FEED_ORDER)


def importance_selection(
    spark: SparkSession,
    data_dir: str,
    threshold: float = selection.MIN_IMPORTANCE,
    top_k: int = selection.TOP_FEATURES,
) -> DataFrame:
    """Select each run's features that pass the importance threshold or rank in its ``top_k``."""
    runs = read_table(spark, data_dir, "training_runs")
    return selection.select_by_importance(runs, threshold, top_k)


def leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features in each training run whose names suggest target leakage."""
    return selection.leaking_features(read_table(spark, data_dir, "training_runs"))
