"""However a stream is cut up, stopped and replayed, it ends at its batch definition."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql, connect
from tests.tables import feed_row
from wardcast.definitions import get_job_sql, inline_shared_subqueries
from wardcast.sources.store import PERIOD_SETTING, Table
from wardcast.streaming import feed, serving
from wardcast.streaming.runner import Pace

STREAMED_TABLES = ("capacity_feed", "forecasts", "predict_requests", "prediction_audit")

SIDE_OUTPUTS = {
    feed.stream_feed_upsert: {
        "live_feed_quarantine": "select * from feed_rows where not has_key"
    },
    serving.stream_request_scoring: {
        "live_audit_log": "select * from request_scores where horizon = 1 and status = 'ok'",
        "live_dead_letters": "select * from request_scores where horizon = 1 and status <> 'ok'",
    },
}


def delete_last_commit(out: str) -> None:
    """As if the job had died between writing its last batch and noting it."""
    (commits,) = Path(out).glob("*/progress/commits")
    last = max(commits.glob("[0-9]*"))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_feed_upsert,
        feed.stream_feed_health,
        feed.stream_feed_drift,
        feed.stream_latest_features,
        serving.stream_request_scoring,
        serving.stream_prediction_health,
        serving.stream_prediction_silences,
        serving.stream_backtest_errors,
    ],
)
def test_batches_restarts_and_replays_do_not_matter(spark, tables, out, job):
    records = generate_edge_case_tables()

    def deliver(third: int) -> str:
        return tables(**{name: records[name][third::3] for name in STREAMED_TABLES})

    tables(
        **{
            name: rows[::3] if name in STREAMED_TABLES else rows
            for name, rows in records.items()
        }
    )
    data_dir = deliver(2)
    job(spark, data_dir, out, pace=Pace(files_per_batch=1))
    delete_last_commit(out)
    deliver(1)
    final = job(spark, data_dir, out, pace=Pace(files_per_batch=1))

    connection = connect(data_dir)
    assert_matches_sql(final.toArrow(), connection, get_job_sql(job.__name__))
    for table, statement in SIDE_OUTPUTS.get(job, {}).items():
        expected = connection.sql(inline_shared_subqueries(statement)).fetchall()
        assert Table(spark, f"{out}/{table}").read().count() == len(expected) > 0


def test_a_crash_between_outputs_doubles_nothing(
    spark, awkward_dir, out, setting, monkeypatch
):
    setting(PERIOD_SETTING, "day")
    append = Table.append

    def append_or_stop(table, *arguments):
        if table.path.endswith("dead_letters"):
            raise InterruptedError
        return append(table, *arguments)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "append", append_or_stop)
        serving.stream_request_scoring(spark, awkward_dir, out)
    final = serving.stream_request_scoring(spark, awkward_dir, out).toArrow()
    assert_matches_sql(
        final, connect(awkward_dir), get_job_sql("stream_request_scoring")
    )
    assert Table(spark, f"{out}/live_audit_log").read().count() == final.num_rows / 7
    assert not Table(spark, f"{out}/live_dead_letters").read().isEmpty()


def test_correcting_a_huge_actual_leaves_no_trace(spark, tables, out):
    made = {"target_date": date(2024, 7, 1), "model_version": "v1", "y_pred": 10.5}
    data_dir = tables(
        forecasts=[{**made, "state": state} for state in "AB"],
        capacity_feed=[
            feed_row(1, 1, "A", "2024-07-01", "1e200"),
            feed_row(2, 1, "B", "2024-07-01"),
        ],
    )
    serving.stream_backtest_errors(spark, data_dir, out)
    tables(capacity_feed=[feed_row(3, 2, "A", "2024-07-01")])
    (day,) = serving.stream_backtest_errors(spark, data_dir, out).collect()
    assert (day.n_samples, day.rmse, day.mae) == (2, 0.5, 0.5)
