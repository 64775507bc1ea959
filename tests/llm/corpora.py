"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "_key",
    "_rank",
    "_digest",
    "_hashed",
    "_word",
    "_count",
    "_lines",
    "a.b",
)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    columns = "doc_id", "text", "lang", "source"
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def row_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def keeps_clashing_columns(rows: Iterable[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"x{rng.randrange(10**6)}"
    return edited


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
