"""Remove near-duplicate lines using an exact set-similarity join.

Each line is represented as a set of words ordered by ascending frequency. Two lines that meet the
Jaccard threshold share a word in their prefixes (prefix filter), have similar sizes (length
filter), and have enough words remaining after the first shared one (positional filter); see Xiao
et al., WWW 2008. A 128-bit parity bitmap of each set prunes most other pairs, so only the lines in
candidate pairs need to be fetched and verified. None of the filters produces false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm import arrays
from wardcast.llm.bloom import apply_bloom_filter
from wardcast.llm.counting import count_slots
from wardcast.llm.frames import (
    column,
    document_key,
    first_row_per_key,
    join_lookup,
    unused_column_name,
    materialise_stage,
    text_or_empty,
)
from wardcast.llm.tiles import (
    replicate_across_tiles,
    count_group_partitions,
    map_tiles,
    assign_tiles,
)
from wardcast.operators.keyed import broadcast_if_small

# A token packs a word's frequency level above its hash bits, so tokens sort rarest first.
_HASH_BITS, _TOKEN_BITS, _TOP_LEVEL = 42, 48, 63
_ROUNDING_TOLERANCE = 1e-9
_POSTING_COLUMNS = ("group", "member", "size", "position", "low", "high")
_CANDIDATE_SCHEMA = "later long, earlier long, difference int"


@dataclass(frozen=True)
class LineDedupConfig:
    """``threshold`` is the minimum Jaccard similarity for two lines to match.

    The other settings affect only performance: word counts use ``rarity_slots`` hash slots, which
    are broadcast, and lines sharing a word are compared in tiles of about ``tile_rows`` rows.
    """

    threshold: float = 0.8
    rarity_slots: int = 1 << 22
    tile_rows: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.rarity_slots.bit_count() != 1:
            raise ValueError("rarity_slots must be a power of two")


def _frequency_level(counts: np.ndarray | int) -> np.ndarray:
    """Bucket word counts on a log scale. A word has level 0 only if it occurs once."""
    return np.minimum(np.ceil(2 * np.log2(np.maximum(counts, 1))), _TOP_LEVEL).astype(
        np.uint8
    )


def _word_frequency_levels(texts: DataFrame, n_slots: int) -> np.ndarray:
    def compute_slots(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.hash_words(batch["text"])[0].view(np.int64) & (n_slots - 1)

    return _frequency_level(count_slots(texts.select("text"), compute_slots, n_slots))


def _compute_line_features(
    lines: pa.Array, levels: np.ndarray, threshold: float
) -> tuple[np.ndarray, dict]:
    """Return the indices of non-blank lines and their feature columns."""
    hashes, line_idx = arrays.hash_words(lines)
    word_levels = levels[hashes.view(np.int64) & (len(levels) - 1)].astype(np.int64)
    tokens = word_levels << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    keys = arrays.sorted_distinct(line_idx << _TOKEN_BITS | tokens)

    sizes = np.bincount(keys >> _TOKEN_BITS)
    nonblank_idx = np.flatnonzero(sizes)
    sizes = sizes[nonblank_idx]
    starts = np.cumsum(sizes) - sizes
    # Skip words that occur once in the corpus: they sort first and cannot match another line.
    n_skipped = (
        np.searchsorted(keys, nonblank_idx << _TOKEN_BITS | 1 << _HASH_BITS) - starts
    )
    prefix_sizes = (
        sizes - np.ceil(threshold * sizes - _ROUNDING_TOLERANCE).astype(np.int64) + 1
    )
    n_postings = np.maximum(np.minimum(prefix_sizes, sizes) - n_skipped, 0)
    row_idx, offsets = arrays.ragged_indices(n_postings)
    prefixes = keys[(starts + n_skipped)[row_idx] + offsets] & ((1 << _TOKEN_BITS) - 1)

    high_bits = np.bitwise_xor.reduceat((keys >> 6 & 1) << (keys & 63), starts)
    line_bytes = (
        lines.take(nonblank_idx).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return nonblank_idx, {
        "digest": pa.array(map(xxhash.xxh3_128_digest, line_bytes), pa.binary()),
        "size": sizes.astype(np.int32),
        "low": np.bitwise_xor.reduceat(1 << (keys & 63), starts) ^ high_bits,
        "high": high_bits,
        "skipped": n_skipped.astype(np.int32),
        "prefix": arrays.list_array(prefixes, n_postings),
    }


def _distinct_lines(texts: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Return each non-blank line's first occurrence with its features and unique ``member`` id."""
    levels = texts.sparkSession.sparkContext.broadcast(
        _word_frequency_levels(texts, rules.rarity_slots)
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            doc_idx, line_numbers = arrays.ragged_indices(
                pc.list_value_length(doc_lines).to_numpy()
            )
            lines = doc_lines.flatten()
            for chunk in arrays.text_slices(lines):
                nonblank_idx, features = _compute_line_features(
                    lines[chunk], levels.value, rules.threshold
                )
                nonblank_idx += chunk.start
                locations = {
                    "doc": batch["doc"].take(doc_idx[nonblank_idx]),
                    "number": np.int32(line_numbers[nonblank_idx]),
                }
                yield pa.record_batch(locations | features)

    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, number int, digest binary, size int,"
        " low long, high long, skipped int, prefix array<long>"
    )
    first_occurrences = first_row_per_key(
        texts.mapInArrow(extract_features, schema), "digest", ["doc", "number"]
    )
    return materialise_stage(
        first_occurrences.drop("digest").withColumn(
            "member", F.monotonically_increasing_id()
        )
    )


def _filter_candidate_pairs(
    rows: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs within a tile that pass all filters, with their bitmap Hamming distance."""
    tile, size, position, low_bits, high_bits = arrays.columns_to_numpy(
        rows, "tile", *_POSTING_COLUMNS[2:]
    )
    tile = np.cumsum(np.diff(tile, prepend=tile[0]) != 0) << 32
    order = np.argsort(tile + size, kind="stable")
    size, remaining = size[order], (size - position)[order]
    low_bits = low_bits[order].view(np.uint64)
    high_bits = high_bits[order].view(np.uint64)
    # Two lines match if their overlap is at least this fraction of their combined size.
    overlap_ratio = threshold / (1 + threshold) * (1 - _ROUNDING_TOLERANCE)
    max_candidate_size = np.minimum(remaining / overlap_ratio - size, 1 << 31).astype(
        np.int64
    )
    stops = np.searchsorted(tile + size, tile + max_candidate_size, "right")
    for i, j in arrays.iter_index_pairs(stops):
        total_size = size[i] + size[j]
        distance = np.bitwise_count(low_bits[i] ^ low_bits[j]) + np.bitwise_count(
            high_bits[i] ^ high_bits[j]
        )
        is_candidate = (remaining[j] >= overlap_ratio * total_size) & (
            distance <= (1 - 2 * overlap_ratio) * total_size
        )
        yield order[i[is_candidate]], order[j[is_candidate]], distance[is_candidate]


def _filter_paired_rows(
    rows: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    has_candidate = np.zeros(len(rows), bool)
    for i, j, _ in _filter_candidate_pairs(rows, threshold):
        has_candidate[i] = has_candidate[j] = True
    yield rows.filter(has_candidate)


def _generate_candidates(
    rows: pa.RecordBatch, threshold: float, nearest: bool
) -> Iterator[pa.RecordBatch]:
    """Yield all candidate pairs, or each later line's nearest. ``rows`` must be in corpus order."""
    line_ids, is_probe, is_build = arrays.columns_to_numpy(
        rows, "member", "seeks", "hosts"
    )
    for i, j, distance in _filter_candidate_pairs(rows, threshold):
        later = np.maximum(i, j)
        earlier = np.minimum(i, j)
        selected = np.flatnonzero(
            is_probe[later] & is_build[earlier] & (line_ids[i] != line_ids[j])
        )
        if nearest:
            selected = selected[np.argsort(distance[selected], kind="stable")]
            selected = selected[np.unique(later[selected], return_index=True)[1]]
        columns = [
            line_ids[later[selected]],
            line_ids[earlier[selected]],
            np.int32(distance[selected]),
        ]
        yield pa.record_batch(columns, ["later", "earlier", "difference"])


def _candidate_postings(lines: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Return the inverted-index postings (prefix word, line) that may be part of a match."""
    postings = (
        lines.select("*", F.posexplode("prefix").alias("nth", "group"))
        .withColumn("position", F.col("skipped") + F.col("nth"))
        .select(*_POSTING_COLUMNS)
    )
    frequent_postings = postings.where(
        F.col("group") >= int(_frequency_level(rules.tile_rows)) << _HASH_BITS
    )
    # Prefilter a word's postings only if they fit in one tile; otherwise all remain candidates.
    hot_keys = broadcast_if_small(
        materialise_stage(
            count_group_partitions(frequent_postings, rules.tile_rows).where(
                "n_parts > 1"
            )
        )
    )
    hot_postings = frequent_postings.join(hot_keys, "group", "left_semi")
    tiled = postings.join(hot_keys, "group", "left_anti").withColumnRenamed(
        "group", "tile"
    )
    filtered_postings = map_tiles(
        tiled, partial(_filter_paired_rows, threshold=rules.threshold), tiled.schema
    )
    locations = lines.select("member", "doc", "number")
    return materialise_stage(
        hot_postings.union(filtered_postings).join(locations, "member")
    )


def _get_candidate_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``member, doc, number, words`` for each candidate line."""
    candidate_lines = candidates.select(
        "doc", F.struct("member", "number").alias("line")
    )
    candidate_docs = first_row_per_key(
        apply_bloom_filter(texts, F.col("doc"), candidate_lines), "doc", ["doc"]
    )
    words = F.array_remove(
        F.array_distinct(F.split(F.col("lines")[F.col("number")], r"\s")), ""
    )
    return materialise_stage(
        candidate_docs.join(
            candidate_lines.groupBy("doc").agg(F.collect_set("line").alias("wanted")),
            "doc",
        )
        .withColumn("lines", F.split("text", r"\n"))
        .select("doc", "lines", F.inline("wanted"))
        .select("member", "doc", "number", words.alias("words"))
    )


def _verify_pairs(pairs: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """Return the later line's ``member, doc, number`` for pairs that meet the Jaccard threshold."""
    pairs = join_lookup(
        pairs, F.col("earlier"), words.select("member", "words"), "others", "inner"
    )
    n_shared = F.size(F.array_intersect("words", "others"))
    return (
        pairs.withColumnRenamed("later", "member")
        .join(words, "member")
        .where(n_shared / (F.size("words") + F.size("others") - n_shared) >= threshold)
        .select("member", "doc", "number")
    )


def _find_duplicate_lines(
    lines: DataFrame, texts: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Return the distinct lines that are near-duplicates of an earlier line.

    One match is enough to mark a duplicate, so the first pass verifies only each line's nearest
    candidate. This keeps the cost linear for large near-duplicate clusters. The second pass checks
    only the unmatched lines against all their candidates.
    """
    candidates = _candidate_postings(lines, rules)
    words = _get_candidate_words(candidates, texts)

    def generate_pairs(tiled: DataFrame, nearest: bool) -> DataFrame:
        tile_fn = partial(
            _generate_candidates, threshold=rules.threshold, nearest=nearest
        )
        return map_tiles(tiled, tile_fn, _CANDIDATE_SCHEMA, order=["doc", "number"])

    tiled = assign_tiles(
        candidates, count_group_partitions(candidates, rules.tile_rows)
    )
    nearest = F.min_by("earlier", "difference").alias("earlier")
    nearest_pairs = generate_pairs(tiled, nearest=True).groupBy("later").agg(nearest)
    matched = materialise_stage(_verify_pairs(nearest_pairs, words, rules.threshold))

    flagged = candidates.join(
        matched.select("member", F.lit(True).alias("settled")), "member", "left"
    )
    tiled = replicate_across_tiles(flagged, F.col("settled").isNull(), rules.tile_rows)
    remaining_pairs = (
        generate_pairs(tiled, nearest=False).select("later", "earlier").distinct()
    )
    return matched.union(
        materialise_stage(
            _verify_pairs(remaining_pairs, words, rules.threshold).distinct()
        )
    )


def dedupe_lines(
    docs: DataFrame,
    rules: LineDedupConfig = LineDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that match any earlier line, even if the earlier line is also removed.

    Lines are split on line feeds and ordered by document id (nulls last), then line number. Words
    are split on ASCII whitespace and compared exactly. Blank lines are always kept.

    Every row is returned with ``n_lines`` (the original line count) and ``removed_lines``
    (zero-based line numbers), overwriting any columns with those names. Null text stays null, and
    null or empty text has zero lines. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("doc"), text_or_empty(text_col).alias("text"))
    first_occurrences = _distinct_lines(texts, rules)
    line_status = first_occurrences.select(
        "doc", "number", F.lit(None).alias("matched")
    ).union(
        _find_duplicate_lines(first_occurrences, texts, rules).select(
            "doc", F.lit(None), "number"
        )
    )
    unique_numbers = F.array_except(F.collect_list("number"), F.collect_list("matched"))
    unique_col = unused_column_name(docs, "novel")
    lines_col = unused_column_name(docs, "lines")
    joined = join_lookup(
        docs,
        key,
        line_status.groupBy("doc").agg(unique_numbers.alias("novel")),
        unique_col,
    )

    line_numbers = F.transform(lines_col, lambda _, index: index)
    duplicate_or_blank = F.array_except(line_numbers, F.coalesce(unique_col, F.array()))
    retained_lines = F.transform(
        F.array_except(line_numbers, "removed_lines"), lambda n: F.col(lines_col)[n]
    )
    return (
        joined.withColumn(lines_col, F.split(text_or_empty(text_col), r"\n"))
        .withColumn(
            "n_lines", F.when(column(text_col) != "", F.size(lines_col)).otherwise(0)
        )
        .withColumn(
            "removed_lines",
            F.filter(duplicate_or_blank, lambda n: F.col(lines_col)[n].rlike(r"\S")),
        )
        .withColumn(
            text_col,
            F.when(column(text_col).isNotNull(), F.array_join(retained_lines, "\n")),
        )
        .drop(unique_col, lines_col)
    )
