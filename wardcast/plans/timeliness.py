"""Reporting timeliness per state: freshness, outages and delays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import DAY_KEY, FEED_ORDER, OCCUPANCY
from wardcast.functions.sql import day, derive, aliased_columns
from wardcast.functions.times import utc_day
from wardcast.operators.calendar import find_reporting_gaps
from wardcast.operators.feed import (
    get_daily_measure,
    snapshot_to_versions,
    parse_feed_rows,
)
from wardcast.settings import HealthRules, PullRules
from wardcast.sources.inputs import read_table

FEED_START = date(2024, 7, 1)


def state_freshness(
    spark: SparkSession,
    data_dir: str,
    max_days_behind: int = HealthRules.max_days_behind,
) -> DataFrame:
    """Compute each state's lag behind the last pull, which a table-wide freshness check misses."""
    pulls = read_table(spark, data_dir, "pulls")
    last_pull_date = pulls.selectExpr(utc_day("max(pulled_at)")).first()[0]
    as_of = day(last_pull_date) if last_pull_date else "date(null)"
    snapshot = snapshot_to_versions(
        read_table(spark, data_dir, "capacity_daily"), [OCCUPANCY]
    )
    feed = parse_feed_rows(read_table(spark, data_dir, "capacity_feed"), [OCCUPANCY])
    grouped_by_state = (
        snapshot.unionByName(feed).where(f"date <= {as_of}").groupBy("state")
    )
    latest_date_exprs = aliased_columns(
        latest_date="max(date)",
        latest_value_date=f"max(if({OCCUPANCY} is null, null, date))",
    )
    return derive(
        grouped_by_state.agg(*latest_date_exprs),
        days_behind=f"datediff({as_of}, latest_date)",
        value_days_behind=f"datediff({as_of}, latest_value_date)",
        fresh=f"datediff({as_of}, latest_date) <= {max_days_behind}",
    )


def reporting_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in daily occupancy reporting, which shift row-based lags and get imputed."""
    return find_reporting_gaps(
        get_daily_measure(read_table(spark, data_dir, "capacity_daily")), "occupancy"
    )


def reporting_delay_profile(
    spark: SparkSession,
    data_dir: str,
    since: date = FEED_START,
    late_after_days: int = PullRules.max_days_behind,
) -> DataFrame:
    """Summarise each state's occupancy reporting delay in days and the size of later revisions."""
    feed = parse_feed_rows(read_table(spark, data_dir, "capacity_feed"), [OCCUPANCY])
    version_expr = f"struct({', '.join(FEED_ORDER)}, {OCCUPANCY} as value)"
    daily_df = (
        feed.where(f"date >= {day(since)} and {OCCUPANCY} is not null")
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                earliest=f"min({version_expr})", newest=f"max({version_expr})"
            )
        )
    )
    metrics_df = derive(
        daily_df,
        delay=f"datediff({utc_day('earliest.received_at')}, date)",
        revision="newest.value - earliest.value",
    )
    return metrics_df.groupBy("state").agg(
        *aliased_columns(
            n_days="count(1)",
            mean_delay="avg(delay)",
            max_delay="max(delay)",
            n_late=f"count_if(delay > {late_after_days})",
            n_revised="count_if(revision <> 0)",
            mean_abs_revision="avg(abs(revision))",
        )
    )
