"""Track processed pulls and validate those that are new or have received more rows."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.functions.sql import aliased_columns
from wardcast.operators.validation import validate_pulls
from wardcast.session import collect_records, create_small_dataframe
from wardcast.settings import PullRules
from wardcast.sources.store import Table

LOADED, REJECTED = "loaded", "rejected"


def build_pull_filter(pull_ids: Iterable[int]) -> str:
    id_list = ", ".join(map(str, pull_ids))
    return f"pull_id in ({id_list})" if id_list else "false"


def filter_by_pull_ids(df: DataFrame, pull_ids: Iterable[int]) -> DataFrame:
    """Filter by pull id (one per day), using a pushed-down predicate to skip all other files."""
    return df.where(build_pull_filter(pull_ids))


def find_pending_pulls(pulls: DataFrame, feed: DataFrame, ledger: Table) -> list[int]:
    """Return ids of pulls missing from ``ledger`` or whose row count differs from ``n_rows``."""
    pull_ids = pulls.select("pull_id")
    if ledger.exists():
        recorded_counts = pull_ids.join(
            ledger.read().select("pull_id", "n_rows"), "pull_id", "left"
        )
        row_counts = recorded_counts.join(
            feed.groupBy("pull_id").count(), "pull_id", "left"
        )
        pull_ids = row_counts.where("not (n_rows <=> coalesce(count, 0))")
    return [row.pull_id for row in pull_ids.collect()]


@dataclass(frozen=True)
class PullValidationResult:
    """The result of validating the pending pulls.

    ``before`` holds the existing ledger records and ``judged`` the newly validated ones, both
    keyed by pull id. ``verdicts`` holds the newly validated records as a DataFrame.
    """

    before: dict[int, dict]
    judged: dict[int, dict]
    verdicts: DataFrame

    def judged_as(self, outcome: str) -> list[int]:
        return [
            pull_id
            for pull_id, record in self.judged.items()
            if record["outcome"] == outcome
        ]

    @property
    def all_loaded(self) -> dict[int, dict]:
        records = self.before | self.judged
        return {
            pull_id: record
            for pull_id, record in records.items()
            if record["outcome"] == LOADED
        }


def validate_pending_pulls(
    pulls: DataFrame,
    feed: DataFrame,
    ledger: Table,
    quarantine_path: str,
    rules: PullRules,
) -> PullValidationResult | None:
    """Validate the pending pulls, if any, and sync the quarantine table with the results.

    A pull is always validated in full, so a late row can change its outcome in either direction.
    """
    if not (pending_ids := find_pending_pulls(pulls, feed, ledger)):
        return None
    pending_rows = filter_by_pull_ids(feed, pending_ids)
    last_row_ids = pending_rows.groupBy("pull_id").agg(
        *aliased_columns(last_row_id="max(row_id)")
    )
    validated = validate_pulls(
        pending_rows, filter_by_pull_ids(pulls, pending_ids), rules
    )
    outcomes = validated.join(last_row_ids, "pull_id", "left").selectExpr(
        "pull_id",
        "pulled_at",
        "header",
        "n_rows",
        "last_row_id",
        f"if(overall_status = 'PASS', '{LOADED}', '{REJECTED}') as outcome",
        "array_join(failed_checks, ',') as failed_checks",
    )
    records = collect_records(outcomes)
    prior_records = collect_records(ledger.read()) if ledger.exists() else []
    result = PullValidationResult(
        {record["pull_id"]: record for record in prior_records},
        {record["pull_id"]: record for record in records},
        create_small_dataframe(ledger.spark, records, outcomes.schema).coalesce(1),
    )
    quarantine = Table(ledger.spark, quarantine_path, "pull_id", clustered=True)
    rejected_ids = result.judged_as(REJECTED)
    partitions = set(map(str, pending_ids))
    if rejected_ids or partitions.intersection(quarantine.partitions()):
        reasons = result.verdicts.select("pull_id", "failed_checks")
        rejected_rows = filter_by_pull_ids(feed, rejected_ids).join(reasons, "pull_id")
        quarantine.replace_partitions(rejected_rows, partitions)
    return result
