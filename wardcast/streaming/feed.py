"""Streaming jobs that incrementally maintain tables from the raw feed."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import DAY_KEY, FEED_ORDER, MEASURES, OCCUPANCY
from wardcast.functions.cells import parse_date, parse_number, is_blank
from wardcast.functions.sql import derive, aliased_columns, number
from wardcast.functions.times import utc_day
from wardcast.operators import feed as feeds
from wardcast.operators.calendar import LAGS, WINDOWS
from wardcast.operators.drift import FixedBins
from wardcast.operators.keyed import latest
from wardcast.plans.drift import stored_baseline
from wardcast.session import (
    resolve_output_folder,
    repartition_small_scan,
    run_concurrently,
)
from wardcast.settings import MONITORING_START, DriftRules, HealthRules
from wardcast.sources.store import Table, by_period
from wardcast.streaming.runner import Pace, run_stream_to_table


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest typed row per state and day; quarantine each invalid-key row once."""
    output_root = resolve_output_folder(spark, output_dir)
    table = Table(spark, f"{output_root}/live_feed", by_period(spark, "date"))
    arrival_partition = by_period(spark, utc_day("received_at"))
    quarantine = Table(spark, f"{output_root}/live_feed_quarantine", arrival_partition)

    def process_batch(batch: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: table.upsert(
                feeds.get_latest_feed_rows(batch), DAY_KEY, FEED_ORDER
            ),
            lambda: quarantine.append_new(
                feeds.get_invalid_key_rows(batch).distinct(), ["row_id"]
            ),
        )

    return run_stream_to_table(
        table, pace.read(spark, data_dir, "capacity_feed"), process_batch, pace
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_null_rate: float = HealthRules.max_null_rate,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain health counters per state and arrival day; blank states map to the empty string."""
    # Only values with a minus sign can be negative, so checking for it first skips most parsing.
    has_negative = " or ".join(
        f"contains({name}, '-') and {parse_number(name)} < 0" for name in MEASURES
    )
    counters = pace.read(spark, data_dir, "capacity_feed").select(
        *aliased_columns(
            window_date=utc_day("received_at"),
            state=f"if({is_blank('state')}, '', state)",
            n_rows="1L",
            n_nulls=f"bigint({parse_number(OCCUPANCY)} is null)",
            n_negative=f"if({has_negative}, 1L, 0L)",
            n_bad_dates=f"bigint({parse_date('date')} is null)",
            latest_date=parse_date("date"),
            last_received_at="received_at",
        )
    )
    agg_exprs = {
        name: f"sum({name})"
        for name in ("n_rows", "n_nulls", "n_negative", "n_bad_dates")
    }
    agg_exprs |= {name: f"max({name})" for name in ("latest_date", "last_received_at")}

    def merge_counters(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.unionByName(incoming)
            .groupBy("window_date", "state")
            .agg(*aliased_columns(agg_exprs))
        )

    path = f"{resolve_output_folder(spark, output_dir)}/live_feed_health"
    table = Table(spark, path, by_period(spark, "window_date"))
    totals = run_stream_to_table(
        table,
        counters,
        lambda batch, batch_id: table.merge(batch, merge_counters, batch_id),
        pace,
    )
    return totals.selectExpr(
        "window_date",
        "state",
        "n_rows",
        "n_nulls / n_rows as null_rate",
        "n_negative",
        "n_bad_dates",
        "latest_date",
        "last_received_at",
        f"n_nulls / n_rows <= {number(max_null_rate)} as completeness_ok",
    )


def stream_feed_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = MONITORING_START,
    rules: DriftRules = DriftRules(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each pull's population stability index (PSI) against the stored baseline.

    The history includes bin counts, so a pull split across batches is scored as a whole. The
    original bins are stored and reused, because counts from different baselines cannot be summed.
    """
    output_root = resolve_output_folder(spark, output_dir)
    group_keys = ["pull_id"]
    table = Table(spark, f"{output_root}/live_feed_drift")
    if table.exists():
        bins = FixedBins(**table.notes())
    else:
        bins = stored_baseline(spark, data_dir, output_root, start).bins()

    def rescore(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return bins.score(
            bins.counts_behind(stored.unionByName(incoming), group_keys),
            group_keys,
            rules,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        typed_rows = feeds.cast_measures(repartition_small_scan(batch, "row_id"))
        scores = bins.score(
            bins.count_columns(typed_rows, group_keys), group_keys, rules
        )
        table.merge(scores, rescore, batch_id, asdict(bins))

    raw_measures = pace.read(spark, data_dir, "capacity_feed").select(
        "row_id", *group_keys, *MEASURES
    )
    history = run_stream_to_table(table, raw_measures, process_batch, pace)
    return history.select(*group_keys, "feature", "n_current", "psi", "drift_level")


def _compute_latest_features(versions: DataFrame) -> DataFrame:
    """Compute each state's features and the ``recent`` row versions needed by later updates."""
    daily_rows = derive(
        latest(versions, DAY_KEY, FEED_ORDER),
        age="datediff(max(date) over (partition by state), date)",
    )
    agg_exprs = {
        "date": "max(date)",
        "occupancy": "max(occupancy) filter (where age = 0)",
        **{f"lag_{n}": f"max(occupancy) filter (where age = {n})" for n in LAGS},
        **{f"mean_{n}": f"avg(occupancy) filter (where age < {n})" for n in WINDOWS},
        "std_7": "stddev_samp(occupancy) filter (where age < 7)",
        "recent": f"collect_list(struct(date, {', '.join(FEED_ORDER)}, occupancy))",
    }
    return (
        daily_rows.where(f"age < {max(WINDOWS)}")
        .groupBy("state")
        .agg(*aliased_columns(agg_exprs))
    )


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one row of occupancy features per state, as of its latest date, for scoring.

    A state's latest date only moves forward, so only thirty days of its history are retained.
    """
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/live_features")
    typed_rows = feeds.parse_feed_rows(
        pace.read(spark, data_dir, "capacity_feed"), [OCCUPANCY]
    )
    versions = typed_rows.selectExpr(*DAY_KEY, *FEED_ORDER, f"{OCCUPANCY} as occupancy")

    def process_batch(batch: DataFrame, _: int) -> None:
        if table.exists():
            affected_states = table.read().join(
                batch.select("state").distinct(), "state"
            )
            batch = batch.unionByName(
                affected_states.selectExpr("state", "inline(recent)")
            )
        table.overwrite_keys(_compute_latest_features(batch), ["state"])

    return run_stream_to_table(table, versions, process_batch, pace).drop("recent")
