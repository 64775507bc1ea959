"""Near-duplicate detection using DartMinHash LSH with exact verification.

Documents whose signatures match on an entire band share a bucket. Within a bucket, candidate pairs
are filtered by signature agreement, then verified by computing exact similarity on the texts. Only
the edges needed to connect each duplicate cluster are emitted, rather than all of its pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm import arrays
from wardcast.llm.bloom import BloomFilter, apply_bloom_filter
from wardcast.llm.components import connected_components
from wardcast.llm.dart_minhash import shingle_sets, signature, weighted_jaccard
from wardcast.llm.frames import (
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


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their shingles' weighted Jaccard similarity is at least ``threshold``.
    With the default bands, the false negative rate at similarity 0.8 is below 1 in 10,000.
    ``tile_rows`` sets how many of a bucket's documents are compared at a time and does not affect
    the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 6
    tile_rows: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def n_coordinates(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum matching coordinates: 4.5 standard deviations below the mean at ``threshold``."""
        expected = self.n_coordinates * self.threshold
        return expected - 4.5 * math.sqrt(expected * (1 - self.threshold))


def _compute_signatures(texts: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return ``doc, digest, signature``; identical weighted shingle sets share a digest."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            doc_shingles = list(shingle_sets(batch["text"], rules.shingle_words))
            digests = [
                xxhash.xxh3_128_digest(b"".join(shingles)) for shingles in doc_shingles
            ]
            signatures = [
                signature(shingles, rules.n_coordinates).tobytes()
                for shingles in doc_shingles
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "digest": digests, "signature": signatures}
            )

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, digest binary, signature binary"
    return materialise_stage(texts.mapInArrow(hash_batches, schema))


def _unconnected_candidate_pairs(
    rows: pa.RecordBatch, labels: np.ndarray, rules: NearDedupConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of same-tile candidate pairs whose component ``labels`` differ.

    Each block is sorted by descending signature agreement. A pair is emitted only for its first
    matching band. In a split bucket it is also emitted for its second, because each band is
    partitioned differently, which is what connects the partitions of a large cluster.
    """
    tile, band, n_parts, is_probe, is_build = arrays.columns_to_numpy(
        rows, "tile", "band", "n_parts", "seeks", "hosts"
    )
    signatures = (
        arrays.utf8_buffers(rows["signature"])[0]
        .view("<u2")
        .reshape(len(rows), rules.n_bands, -1)
    )
    signatures = np.ascontiguousarray(signatures.transpose(0, 2, 1))
    for i, j in arrays.iter_index_pairs(np.searchsorted(tile, tile, "right")):
        eligible = (labels[i] != labels[j]) & (
            is_probe[i] & is_build[j] | is_build[i] & is_probe[j]
        )
        i, j = i[eligible], j[eligible]
        matches = signatures[i] == signatures[j]
        agreement = matches.view(np.uint8).sum((1, 2), np.int16)
        n_earlier_bands = (
            matches.all(1) & (np.arange(rules.n_bands) < band[i, None])
        ).sum(1)
        is_candidate = (agreement >= rules.least_agreement) & (
            n_earlier_bands <= (n_parts[i] > 1)
        )
        order = np.argsort(-agreement[is_candidate], kind="stable")
        yield i[is_candidate][order], j[is_candidate][order]


def _screen_candidates(
    rows: pa.RecordBatch, rules: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Flag rows in candidate pairs as ``paired``; keep others only if they need a second pass."""
    paired = np.zeros(len(rows), bool)
    for i, j in _unconnected_candidate_pairs(rows, rows["component"].to_numpy(), rules):
        paired[i] = paired[j] = True
    n_parts, is_probe, is_build = arrays.columns_to_numpy(
        rows, "n_parts", "seeks", "hosts"
    )
    needs_second_pass = (n_parts > 1) & is_probe & is_build
    yield rows.append_column("paired", pa.array(paired)).filter(
        paired | needs_second_pass
    )


def _verify_candidates(
    rows: pa.RecordBatch, rules: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges between components, skipping pairs that are already connected."""
    doc_shingles = [
        shingles
        for texts in arrays.split_text_arrays([rows["text"]])
        for shingles in shingle_sets(texts, rules.shingle_words)
    ]
    old_labels = rows["component"].to_numpy()
    labels = old_labels.copy()
    for left_indices, right_indices in _unconnected_candidate_pairs(
        rows, labels, rules
    ):
        for i, j in zip(left_indices.tolist(), right_indices.tolist()):
            if (
                labels[i] != labels[j]
                and weighted_jaccard(doc_shingles[i], doc_shingles[j])
                >= rules.threshold
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    yield pa.record_batch({"node": old_labels, "parent": labels}).filter(
        old_labels != labels
    )


def _screen_tiles(tiled: DataFrame, rules: NearDedupConfig) -> DataFrame:
    schema = f"{tiled.schema.toDDL()}, paired boolean"
    return materialise_stage(
        map_tiles(tiled, partial(_screen_candidates, rules=rules), schema)
    )


def _find_links(
    screened: DataFrame, texts: DataFrame, rules: NearDedupConfig
) -> DataFrame:
    """Return verified edges from all tiles, shuffling text only for candidate documents."""
    candidates = screened.where("paired")
    if candidates.count() == 0:
        return candidates.selectExpr("component as node", "component as parent")
    candidate_texts = first_row_per_key(
        apply_bloom_filter(texts, F.col("doc"), candidates.select("doc")),
        "doc",
        ["doc"],
    )
    verify = partial(_verify_candidates, rules=rules)
    return map_tiles(
        candidates.join(candidate_texts, "doc"), verify, "node long, parent long"
    )


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(members, F.col("member"), components, "component")
    return joined.withColumn("component", F.coalesce("component", "member"))


def _find_components(
    unique_docs: DataFrame, texts: DataFrame, rules: NearDedupConfig
) -> DataFrame:
    """Find the connected components among documents already deduplicated by digest.

    A bucket too large for one tile is split and first compared within each partition, which
    connects a cluster of near duplicates in linear time. A second pass compares the rows outside
    the bucket's largest component against the whole bucket.
    """
    band_bytes = 2 * rules.band_rows
    bucket_exprs = [
        f"xxhash64({band}, substring(signature, {1 + band * band_bytes}, {band_bytes}))"
        for band in range(rules.n_bands)
    ]
    banded = unique_docs.selectExpr(
        "member",
        "doc",
        "signature",
        f"posexplode(array({', '.join(bucket_exprs)})) as (band, group)",
    )
    partition_counts = materialise_stage(
        count_group_partitions(banded, rules.tile_rows)
    )
    tiled = assign_tiles(
        apply_bloom_filter(banded, F.col("group"), partition_counts), partition_counts
    )
    screened = _screen_tiles(tiled.withColumn("component", F.col("member")), rules)
    components = connected_components(_find_links(screened, texts, rules))

    oversized = screened.where("n_parts > 1").drop("component", "paired")
    if oversized.count() == 0:
        return components
    oversized = _with_component(oversized, components)
    sizes = oversized.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    oversized = materialise_stage(
        join_lookup(oversized, F.col("group"), largest, "largest")
    )
    outside_largest = F.col("component") != F.col("largest.component")
    screened = _screen_tiles(
        replicate_across_tiles(oversized, outside_largest, rules.tile_rows).drop(
            "largest"
        ),
        rules,
    )
    return connected_components(components.union(_find_links(screened, texts, rules)))


def _assign_classes(
    docs: DataFrame, rules: NearDedupConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc, keeper, class_size`` for every row; the first two are document keys."""
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )
    signatures = _compute_signatures(texts, rules)
    unique_docs = materialise_stage(
        first_row_per_key(signatures, "digest", ["doc"]).withColumn(
            "member", F.monotonically_increasing_id()
        )
    )
    labelled = _with_component(unique_docs, _find_components(unique_docs, texts, rules))
    rows = join_lookup(
        signatures, F.col("digest"), labelled.select("digest", "component"), "component"
    )
    summary = F.struct(F.min("doc").alias("keeper"), F.count("*").alias("class_size"))
    clusters = rows.groupBy("component").agg(summary.alias("summary"))
    return join_lookup(rows, F.col("component"), clusters, "summary").select(
        "doc", "summary.*"
    )


def find_near_duplicates(
    docs: DataFrame,
    rules: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept`` for each input row.

    Each duplicate cluster is a connected component. Its ``class_id`` is its smallest id (nulls
    last), which is also the document that is kept. Texts shorter than one shingle match only if
    their words are identical, so null, empty and blank texts form one cluster. Rows with the same
    id and text get the same result. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_classes(docs, rules, id_col, text_col).selectExpr(
        "doc.id as doc_id",
        "keeper.id as class_id",
        "class_size",
        "doc = keeper as kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rules: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per cluster, leaving the columns unchanged.

    Documents without duplicates bypass the shuffle.
    """
    duplicates = materialise_stage(
        _assign_classes(docs, rules, id_col, text_col)
        .where("class_size > 1")
        .distinct()
    )
    key = document_key(id_col, text_col)
    kept_col = unused_column_name(docs, "kept")
    candidates, singletons = BloomFilter.of(duplicates, F.col("doc")).split(docs, key)
    flagged = join_lookup(
        candidates, key, duplicates.selectExpr("doc", "doc = keeper as kept"), kept_col
    )
    retained = flagged.where(F.coalesce(kept_col, F.lit(True))).drop(kept_col)
    return first_row_per_key(retained, key, [key]).union(singletons)
