"""Exact deduplication in two passes with a Bloom filter.

The first pass builds a filter of text hashes that may be duplicated. The second shuffles and
compares only rows that match the filter; all other rows are unique and bypass the shuffle.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty. The smallest id is kept; a null id is kept only if the group has no other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.bloom import MAX_WORDS, BloomFilter
from wardcast.llm.frames import (
    column,
    first_row_per_key,
    unused_column_name,
    text_or_empty,
)
from wardcast.operators.keyed import lookup
from wardcast.session import materialize_as_parquet

# Matches any whitespace run except a single space, the common case, which needs no replacement.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"

# DuckDB SQL equivalent of ``find_exact_duplicates`` for a table named documents.
EXACT_DUPLICATES_SQL = r"""
select doc_id, min(doc_id) over same_text as keep_id, count(*) over same_text as group_size,
    doc_id is not distinct from min(doc_id) over same_text as kept, text_sha256
from (
    select doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
window same_text as (partition by text_sha256)
"""


def text_hash(text_col: str) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return F.sha2(F.regexp_replace(text_or_empty(text_col), _IRREGULAR_SPACE, " "), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Rows with the same id and text each count towards ``group_size`` and get the same ``kept``
    flag. Other columns are ignored, and empty input returns an empty result. ``max_words`` caps
    the size of the broadcast Bloom filter.
    """
    digest = F.col("text_sha256")
    doc_id = F.col("doc_id")
    hashes = materialize_as_parquet(
        docs.select(
            column(id_col).alias("doc_id"), text_hash(text_col).alias("text_sha256")
        )
    )
    candidates, unique = BloomFilter.of_repeats(hashes, digest, max_words).split(
        hashes, digest
    )
    groups = candidates.groupBy(digest).agg(
        F.min(doc_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": doc_id, "group_size": F.lit(1).cast("long")}
    )
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    return (
        lookup(candidates, groups, ["text_sha256"])
        .unionByName(singletons)
        .select(doc_id, "keep_id", "group_size", is_kept, digest)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep exactly one row per text, even among identical rows. Columns are unchanged."""
    digest_col = unused_column_name(docs, "digest")
    hashed = docs.withColumn(digest_col, text_hash(text_col))
    digest = F.col(digest_col)
    candidates, unique = BloomFilter.of_repeats(hashed, digest, max_words).split(
        hashed, digest
    )
    return (
        first_row_per_key(candidates, digest, [column(id_col).asc_nulls_last()])
        .union(unique)
        .drop(digest_col)
    )
