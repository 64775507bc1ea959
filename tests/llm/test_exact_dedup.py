import duckdb
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    row_multiset,
    documents,
    executed_plan,
    keeps_clashing_columns,
    records,
    with_clashing_columns,
)
from wardcast.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from wardcast.llm.jobs import exact_duplicates

LONG_TEXT = "word " * 200_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n\x0b\x0cb"),
    (4, "a\nb"),
    (None, "a b"),
    (6, " a b"),
    (7, "A b"),
    (8, "a\xa0b"),
    (10, None),
    (9, ""),
    (11, " "),
    (12, "\n\n"),
    (13, "twice"),
    (13, "twice"),
    (None, "nameless"),
    (14, LONG_TEXT),
    (15, LONG_TEXT + " "),
    (16, LONG_TEXT + "x"),
    *((100 + i, "hot") for i in range(300)),
]


@pytest.mark.parametrize(("rows", "max_words"), [(ROWS, 1 << 20), (ROWS, 1), ([], 1)])
def test_duplicates_match_sql_regardless_of_bloom_filter_saturation(
    spark, rows, max_words
):
    docs = documents(spark, rows)
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    result = find_exact_duplicates(with_clashing_columns(docs), max_words=max_words)
    assert_matches_sql(result.toArrow(), connection, EXACT_DUPLICATES_SQL)


def test_job_matches_sql_without_python_udfs(spark, sample_dir):
    connection = duckdb.connect()
    result = exact_duplicates(spark, sample_dir)
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_matches_sql(result.toArrow(), connection, EXACT_DUPLICATES_SQL)
    assert "Python" not in executed_plan(result)


def test_deduplication_keeps_one_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_rows = records(drop_exact_duplicates(docs))
    assert row_multiset(deduped_rows, "doc_id") == {
        (n,): 1 for n in (3, 6, 7, 8, 9, 11, 13, None, 14, 16, 100)
    }
    assert list(deduped_rows[0]) == docs.columns and keeps_clashing_columns(
        deduped_rows
    )
