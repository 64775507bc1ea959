"""Parsing, deduplication and revision history for the raw text feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.columns import DAY_KEY, FEED_ORDER, MEASURES, OCCUPANCY
from wardcast.functions.cells import parse_date, parse_number, is_blank, only_digits
from wardcast.functions.sql import derive, aliased_columns
from wardcast.operators.keyed import latest
from wardcast.operators.series import Series, lag, lead

HAS_KEY = f"not {is_blank('state')} and {parse_date('date')} is not null"

_VERSION_COLUMNS = ("row_id", "pull_id", "received_at")


def _select_keyed_rows(feed_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return feed_df.where(HAS_KEY).selectExpr(
        "state", f"{parse_date('date')} as date", *_VERSION_COLUMNS, *measures
    )


def cast_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast the string columns in ``measures`` to numbers; unparseable values become null."""
    string_cols = [
        name for name, dtype in df.dtypes if name in measures and dtype == "string"
    ]
    if len(string_cols) < 2:
        return derive(df, {name: parse_number(name) for name in string_cols})
    flagged_df = derive(df, _digits=only_digits(string_cols))
    return derive(
        flagged_df, {name: parse_number(name, "_digits") for name in string_cols}
    ).drop("_digits")


def parse_feed_rows(
    feed_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse all feed rows that have a state and a valid date into typed columns."""
    return cast_measures(_select_keyed_rows(feed_df, measures), measures)


def get_latest_feed_rows(
    feed_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest row per state and date, parsing measures only after deduplication."""
    return cast_measures(
        latest(_select_keyed_rows(feed_df, measures), DAY_KEY, FEED_ORDER), measures
    )


def get_invalid_key_rows(feed_df: DataFrame) -> DataFrame:
    """Return the raw feed rows that lack a state or a valid date, with a ``reason`` column."""
    reason = f"if({is_blank('state')}, 'no_state', 'no_usable_date')"
    return derive(feed_df.where(f"not ({HAS_KEY})"), reason=reason)


def snapshot_to_versions(
    daily_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Convert snapshot rows to the parsed feed schema.

    Their ``received_at`` is null, so any feed row takes precedence.
    """
    return daily_df.where("state is not null and date is not null").selectExpr(
        *DAY_KEY,
        "row_id",
        "bigint(null) as pull_id",
        "timestamp(null) as received_at",
        *measures,
    )


def merge_snapshot_and_feed(
    daily_df: DataFrame, feed_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest feed row per state and date, falling back to the last snapshot row."""
    versions_df = snapshot_to_versions(daily_df, measures).unionByName(
        get_latest_feed_rows(feed_df, measures)
    )
    return latest(versions_df, DAY_KEY, FEED_ORDER)


def get_daily_measure(
    daily_df: DataFrame, measure: str = OCCUPANCY, name: str = "occupancy"
) -> DataFrame:
    """Return a snapshot measure per state and date, deduplicated by highest ``row_id``."""
    valid_df = daily_df.where("state is not null and date is not null")
    return valid_df.groupBy(*DAY_KEY).agg(
        *aliased_columns({name: f"max_by({measure}, row_id)"})
    )


def build_occupancy_versions(observations_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per state and date, with a new version when occupancy changes.

    ``observations_df`` must have at most one row per state, date and ``received_at``.
    """
    series = Series.of(observations_df, DAY_KEY, ["received_at"])
    changes = series.nearby(
        {"was": lag("occupancy"), "seen_at": lag("received_at")}
    ).where("seen_at is null or not (occupancy <=> was)")
    versions = changes.numbered().nearby({"valid_to": lead("received_at")})
    return versions.rows.selectExpr(
        *DAY_KEY,
        "int(position) as version_no",
        "occupancy",
        "received_at as valid_from",
        "valid_to",
        "pull_id",
    )
