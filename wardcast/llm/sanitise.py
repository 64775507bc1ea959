"""Information-theoretic sanitisation: redact protected entities and the terms that disclose them.

Entities are pattern-matched identifiers plus any terms specified by the caller. An entity found in
``n_e`` of ``N`` documents has information content ``log(N / n_e)``. The amount a term discloses is
their pointwise mutual information, ``log(N n_et / (n_e n_t))``, where ``n_t`` documents contain the
term and ``n_et`` contain it near the entity. A term that discloses too large a fraction is
generalised or redacted everywhere, even where the entity is absent. See Sanchez and Batet,
JASIST 2016.

Terms are case-insensitive runs of letters and digits, identified by their hashes.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardcast.llm import arrays
from wardcast.llm.bloom import bloom_join_lookup
from wardcast.llm.frames import (
    column,
    join_lookup,
    unused_column_name,
    materialise_stage,
    text_or_empty,
)
from wardcast.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalise_identifier,
    find_identifiers,
    replace_spans,
)

REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_BITS, _ROW_BITS = 48, 15
_TERM_FILTER_SLOTS = 1 << 24
_SLICES_PER_COUNT_BATCH = 64
_SEPARATORS_AS_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_SPAN_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.string()))
)
_REDACTION_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "text": pa.string()})


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and replacing unsafe terms.

    A term is unsafe if it discloses at least ``max_disclosure`` of any entity's information
    content. To rule out chance co-occurrence, it must appear within ``window`` terms of the entity
    in at least ``min_support`` documents. Duplicate passages are not independent evidence, so a
    term that also appears in other documents needs ``min_support`` distinct contexts.

    ``protected`` lists single terms to redact in addition to the identifiers.
    ``taxonomy`` maps each term to its parent. An unsafe term is replaced by its nearest safe
    ancestor, or redacted if there is none. An ancestor's occurrences include all its descendants'.
    """

    max_disclosure: float = 0.95
    min_support: int = 2
    window: int = 10
    protected: Sequence[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-term character with a space."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    data, offsets = arrays.utf8_buffers(lowered)
    buffers = map(
        pa.py_buffer, (offsets, data.tobytes().translate(_SEPARATORS_AS_SPACES))
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def _hash_terms(normalised: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, row_ids = arrays.hash_words(normalised)
    return (hashes >> (64 - _TERM_BITS)).view(np.int64), row_ids


def _locate_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the term hashes, start offsets and end offsets for each text."""
    normalised = _normalise_texts(texts)
    hashes, row_ids = _hash_terms(normalised)
    hashes_by_text = np.split(
        hashes, np.searchsorted(row_ids, np.arange(1, len(texts)))
    )
    for text, terms in zip(normalised.to_pylist(), hashes_by_text):
        in_term = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32) != ord(" ")
        boundaries = np.flatnonzero(in_term[1:] != in_term[:-1])
        yield terms, boundaries[::2], boundaries[1::2]


class _ConceptIndex:
    """Index of the protected terms and taxonomy, keyed by term hash."""

    def __init__(self, rules: DisclosureConfig):
        leaf_terms = {*rules.protected, *rules.taxonomy} - set(rules.taxonomy.values())
        names = [*leaf_terms, *rules.taxonomy.values()]
        hashes = {}
        for name, (terms, _, _) in zip(
            names, _locate_terms(pa.array(names, pa.string()))
        ):
            if name in leaf_terms and len(terms) != 1:
                raise ValueError(f"{name!r} is not a single term")
            hashes[name] = int(np.bitwise_xor.reduce(terms))
        self.protected = [hashes[name] for name in rules.protected]
        self._names = {hashes[name]: name for name in rules.taxonomy.values()}
        self._broader = {
            hashes[term]: hashes[parent] for term, parent in rules.taxonomy.items()
        }
        self._sorted = (
            np.array(sorted(self._broader.items()), np.int64).reshape(-1, 2).T
        )
        unresolved = set(self._broader)
        while unresolved:
            parents = {self._broader[term] for term in unresolved} & unresolved
            if parents == unresolved:
                raise ValueError("the taxonomy has a cycle")
            unresolved = parents

    def with_broader(
        self, terms: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each term occurrence to include all of its ancestors in the taxonomy."""
        children, parents = self._sorted
        has_parent = np.isin(terms, children)
        if not has_parent.any():
            return terms, row_ids
        ancestors = self.with_broader(
            parents[children.searchsorted(terms[has_parent])], row_ids[has_parent]
        )
        return np.concatenate([terms, ancestors[0]]), np.concatenate(
            [row_ids, ancestors[1]]
        )

    def replacement(self, term: int, unsafe_terms: set[int]) -> str:
        while term in unsafe_terms:
            term = self._broader.get(term)
        return self._names.get(term, REDACTION_PLACEHOLDER)


def _extract_entity_contexts(
    texts: DataFrame, concepts: _ConceptIndex, window: int
) -> DataFrame:
    """Return ``entity, terms``: one row per entity per document, with its context terms."""

    def collect_contexts(text: str, terms, starts, ends) -> dict[int, set[int]]:
        protected_positions = np.flatnonzero(np.isin(terms, concepts.protected))
        mentions = [(int(terms[pos]), pos, pos + 1) for pos in protected_positions]
        for span in find_identifiers(text):
            entity = (
                xxhash.xxh3_64_intdigest(normalise_identifier(text, span).encode()) >> 1
            )
            term_range = ends.searchsorted(span.start, "right"), starts.searchsorted(
                span.end
            )
            mentions.append((entity, *term_range))
        contexts = {}
        for entity, start, stop in mentions:
            nearby = terms[max(start - window, 0) : stop + window]
            contexts.setdefault(entity, set()).update(
                concepts.with_broader(nearby, nearby)[0].tolist()
            )
        return contexts

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"entity": pa.int64(), "terms": pa.list_(pa.int64())})
        for chunk in arrays.split_text_arrays(batch["text"] for batch in batches):
            rows = [
                {"entity": entity, "terms": sorted(context)}
                for text, located_terms in zip(chunk.to_pylist(), _locate_terms(chunk))
                for entity, context in collect_contexts(text, *located_terms).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    candidates = (
        texts
        if concepts.protected
        else texts.where(F.col("text").rlike(PREFILTER_PATTERN))
    )
    return candidates.select("text").mapInArrow(
        extract_contexts, "entity long, terms array<long>"
    )


def _build_term_filter(target_terms: DataFrame, concepts: _ConceptIndex) -> Callable:
    """Build a function that finds the distinct ``(term, row)`` matches of target terms in texts.

    The terms are broadcast as a fixed-size bitmap; a later join removes the few false positives.
    """
    slots = (
        target_terms.select(F.pmod("term", _TERM_FILTER_SLOTS).cast("int"))
        .distinct()
        .toArrow()[0]
    )
    mask = np.zeros(_TERM_FILTER_SLOTS, bool)
    mask[slots.to_numpy()] = True
    bitmap = target_terms.sparkSession.sparkContext.broadcast(
        np.packbits(mask, bitorder="little")
    )

    def find_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms, row_ids = concepts.with_broader(*_hash_terms(_normalise_texts(texts)))
        hits = np.flatnonzero(
            bitmap.value[(terms & (_TERM_FILTER_SLOTS - 1)) >> 3] >> (terms & 7) & 1
        )
        packed = arrays.sorted_distinct(terms[hits] << _ROW_BITS | row_ids[hits])
        return packed >> _ROW_BITS, packed & ((1 << _ROW_BITS) - 1)

    return find_occurrences


def _document_frequencies(
    texts: DataFrame, target_terms: DataFrame, concepts: _ConceptIndex
) -> DataFrame:
    """Return corpus-wide document frequencies as ``term, n_docs``."""
    find_occurrences = _build_term_filter(target_terms, concepts)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = arrays.split_text_arrays(batch["text"] for batch in batches)
        for term_arrays in batched(
            (find_occurrences(chunk)[0] for chunk in chunks), _SLICES_PER_COUNT_BATCH
        ):
            term_counts = np.unique(np.concatenate(term_arrays), return_counts=True)
            yield pa.record_batch(list(term_counts), ["term", "n_docs"])

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term long, n_docs long"
    )
    return partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))


def _find_unsafe_terms(
    texts: DataFrame, concepts: _ConceptIndex, rules: DisclosureConfig
) -> DataFrame:
    # Append a null sentinel to every context; its count is the entity's document frequency.
    term = F.explode(F.array_append("terms", F.lit(None).cast("long"))).alias("term")
    contexts = (
        _extract_entity_contexts(texts, concepts, rules.window)
        .groupBy("entity", "terms")
        .count()
    )
    pair_counts = materialise_stage(
        contexts.select("entity", term, "count")
        .groupBy("entity", "term")
        .agg(F.sum("count").alias("count"), F.count("*").alias("n_passages"))
        .where(F.col("count") >= rules.min_support)
    )
    entity_counts = pair_counts.where("term is null").select("entity", "count")
    cooccurrences = pair_counts.where("term is not null")
    term_counts = _document_frequencies(texts, cooccurrences, concepts)
    cooccurrences = join_lookup(
        cooccurrences, F.col("entity"), entity_counts, "n_entity", "inner"
    )
    cooccurrences = join_lookup(
        cooccurrences, F.col("term"), term_counts, "n_term", "inner"
    )
    information_content = F.log(texts.count() / F.col("n_entity"))
    pmi = information_content + F.log(F.col("count") / F.col("n_term"))
    unsafe_pairs = cooccurrences.where(
        F.try_divide(pmi, information_content) >= rules.max_disclosure
    )
    has_support = (F.col("n_passages") >= rules.min_support) | (
        F.col("count") == F.col("n_term")
    )
    return materialise_stage(unsafe_pairs.where(has_support).select("term").distinct())


def _unsafe_terms_by_text(
    texts: DataFrame, unsafe_terms: DataFrame, concepts: _ConceptIndex
) -> DataFrame:
    """Return ``content, terms`` for the texts that contain unsafe terms."""
    find_occurrences = _build_term_filter(unsafe_terms, concepts)

    def match_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            terms, row_ids = find_occurrences(batch["text"])
            yield pa.record_batch(
                {"content": batch["content"].take(row_ids), "term": terms}
            )

    matches = texts.mapInArrow(match_terms, "content long, term long").join(
        unsafe_terms, "term", "semi"
    )
    return materialise_stage(
        matches.groupBy("content").agg(F.collect_set("term").alias("terms"))
    )


def _redact_texts(
    texts: pa.Array, unsafe_terms: pa.Array, concepts: _ConceptIndex
) -> pa.Array:
    """Return the spans and sanitised text for each row; the text is null if there are no spans."""
    texts = texts.fill_null("")
    needs_term_scan = pc.or_(unsafe_terms.is_valid(), bool(concepts.protected))
    located_terms = (
        terms
        for chunk in arrays.split_text_arrays([texts.filter(needs_term_scan)])
        for terms in _locate_terms(chunk)
    )
    rows = []
    for text, matched_terms in zip(texts.to_pylist(), unsafe_terms.to_pylist()):
        spans = find_identifiers(text) if re.search(PREFILTER_PATTERN, text) else []
        if terms_to_redact := {*(matched_terms or ()), *concepts.protected}:
            is_redacted = np.zeros(len(text), bool)
            for span in spans:
                is_redacted[span.start : span.end] = True
            spans += [
                Span("term", start, end, concepts.replacement(term, terms_to_redact))
                for term, start, end in zip(
                    *(values.tolist() for values in next(located_terms))
                )
                if term in terms_to_redact and not is_redacted[start:end].all()
            ]
        rows.append((spans, replace_spans(text, spans) if spans else None))
    return pa.array(rows, _REDACTION_RESULT_TYPE)


def sanitise(
    docs: DataFrame,
    rules: DisclosureConfig = DisclosureConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with sanitised text and the ``spans`` replaced in the original text.

    ``spans`` overwrites any existing column with that name. It lists ``kind, start, end,
    replacement``, ordered by kind (email, ip, card, phone, term) and then by start. An identifier
    is replaced by a placeholder for its kind, such as "[EMAIL]".

    Every row is returned; null text stays null and has no spans. Duplicate rows count as separate
    documents. An entity present in every document has zero information content, so no term can
    disclose it. Almost all rows without unsafe terms bypass the shuffle.
    """
    concepts = _ConceptIndex(rules)
    content_hash = F.xxhash64(text_or_empty(text_col))
    texts = docs.select(
        content_hash.alias("content"), text_or_empty(text_col).alias("text")
    )
    terms_by_text = _unsafe_terms_by_text(
        texts, _find_unsafe_terms(texts, concepts, rules), concepts
    )

    @F.arrow_udf(from_arrow_type(_REDACTION_RESULT_TYPE))
    def redact(texts: pa.Array, unsafe_terms: pa.Array) -> pa.Array:
        return _redact_texts(texts, unsafe_terms, concepts)

    temp_name = unused_column_name(docs, "found")
    temp_col = F.col(temp_name)
    return (
        bloom_join_lookup(docs, content_hash, terms_by_text, temp_name)
        .withColumn(temp_name, redact(text_or_empty(text_col), temp_col))
        .withColumn(text_col, F.coalesce(temp_col["text"], column(text_col)))
        .withColumn("spans", temp_col["spans"])
        .drop(temp_name)
    )
