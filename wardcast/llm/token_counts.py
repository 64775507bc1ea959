"""Compute exact token counts for every prefix of a text using dynamic programming.

Once the counts column is stored, lengths, budgets and truncation points are lookups in Spark SQL.

The tokenizer is a BPE with an end-of-word suffix. It drops whitespace and pre-tokenizes text into
pieces: runs of letters, runs of symbols and single digits. A prefix's count is the count of its
complete pieces plus that of its final partial piece, so each distinct piece is computed once per
batch. Contractions, special tokens and the few words that normalisation restructures are counted
by re-encoding from the last valid token boundary.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from wardcast.llm.arrays import list_array, slices_by_weight, utf8_buffers
from wardcast.llm.prefix_bpe import PieceCounter
from wardcast.session import broadcast_object

BATCH_BYTES = 3 << 20

# Character traits are bit-packed: the normalised code point above a low byte of kind and flags.
_SPACE = 0
_DIGIT = 3
_KIND = 3
_UNSTABLE = 4
_KNOWN = 8
_COMBINES = 16
_CONTRACTION = re.compile("'(?ai:s|t|re|ve|m|ll|d)")
_MIN_TAIL, _MAX_CACHED_CHARS = 16, 256


class _TokenBoundary(NamedTuple):
    """A boundary at character offset ``start``, where token ``first`` follows ``n_before`` tokens."""

    start: int = 0
    n_before: int = 0
    first: int | None = None


class _TokenDeltaFinder:
    """Computes the token count delta for each character of a text."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pieces = PieceCounter(self._tokenizer.model, config["model"])
        self._normalise = self._tokenizer.normalizer.normalize_str
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._traits = np.zeros(0x110000, np.uint32)
        self._min_tail = max(
            [_MIN_TAIL, *(len(x["content"]) for x in config["added_tokens"])]
        )
        self._cached_steps = lru_cache(1 << 16)(self._steps_by_encoding)

    def _traits_of(self, char: str) -> int:
        normalised = self._normalise(char)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letter_break, symbol_break = (
            len(split(probe + normalised[0])) - 1 for probe in "a!"
        )
        is_combining = (
            unicodedata.category(char)[0] == "M" or "\u1160" <= char <= "\u11ff"
        )
        flags = (
            _KNOWN
            | _COMBINES * is_combining
            | _UNSTABLE * (is_combining or len(normalised) > 1)
        )
        return ord(normalised[0]) << 8 | flags | 2 * letter_break | symbol_break

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _later_boundary(
        self, last: _TokenBoundary, tail: str, encoded: Encoding
    ) -> _TokenBoundary | None:
        """Find the last boundary in ``tail`` unaffected by later combining marks or special tokens."""
        ids, offsets = encoded.ids, encoded.offsets
        for index in range(len(ids) - 1, 0, -1):
            pos = offsets[index][0]
            if (
                not 0 < pos <= len(tail) - self._min_tail
                or self._traits[ord(tail[pos])] & _COMBINES
            ):
                continue
            if self._encode(tail[pos:]).ids == ids[index:]:
                return _TokenBoundary(
                    last.start + pos, last.n_before + index, ids[index]
                )
        return None

    def _steps_by_encoding(self, segment: str) -> np.ndarray:
        """Compute token count deltas by re-encoding each prefix from its last valid boundary.

        A boundary stays valid as long as the text after it starts with the same token.
        """
        boundaries, counts = [_TokenBoundary()], [0]
        while (length := len(counts)) <= len(segment):
            last = boundaries[-1]
            encoded = self._encode(tail := segment[last.start : length])
            if last.start and encoded.ids[0] != last.first:
                boundaries.pop()
                continue
            counts.append(last.n_before + len(encoded))
            if length % self._min_tail == 0 and (
                boundary := self._later_boundary(last, tail, encoded)
            ):
                boundaries.append(boundary)
        return np.diff(counts)

    def _odd_steps(self, segment: str) -> np.ndarray:
        is_cacheable = len(segment) <= _MAX_CACHED_CHARS
        return (
            self._cached_steps(segment)
            if is_cacheable
            else self._steps_by_encoding(segment)
        )

    def _piece_steps(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return token count deltas for code points split into pieces at ``starts``."""
        bounds = np.append(starts, len(code_points))
        buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(code_points)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        utf32_bytes, dict_offsets = utf8_buffers(pieces.dictionary)
        dict_offsets = dict_offsets // 4
        utf8_bytes = np.frombuffer(
            utf32_bytes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(np.flatnonzero(utf8_bytes >> 6 != 2), len(utf8_bytes))
        counts = self._pieces.counts(utf8_bytes, byte_offsets[dict_offsets])[
            byte_offsets[1:] - 1
        ]
        deltas = np.diff(counts, prepend=0).astype(np.int16)
        deltas[dict_offsets[:-1]] = counts[dict_offsets[:-1]]
        shifts = np.int32(dict_offsets[pieces.indices.to_numpy()] - starts).repeat(
            np.diff(bounds)
        )
        return deltas[shifts + np.arange(len(code_points), dtype=np.int32)]

    def steps(self, text: str) -> np.ndarray:
        """Return each character's token count delta. ``text`` must begin and end with a space."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        while not (traits := self._traits[code_points]).all():
            for code_point in pc.unique(code_points[traits == 0]).to_pylist():
                self._traits[code_point] = self._traits_of(chr(code_point))
        flags = traits.astype(np.uint8)
        normalised = traits >> 8
        kinds = flags & _KIND
        unstable = flags & _UNSTABLE > 0
        is_space = kinds == _SPACE
        is_start = (kinds != np.roll(kinds, 1)) | (kinds == _DIGIT)

        # Near combining marks, contractions and special tokens, a prefix can pre-tokenize differently
        # from the full text. Those segments, delimited by safe split points, are counted separately.
        ambiguous = (
            unstable
            | np.roll(unstable | (code_points == ord("'")), 1)
            | np.roll(unstable, -1)
        )
        splits = is_start & (is_space | np.roll(is_space, 1) | ~ambiguous)
        fallback = np.zeros(len(text), bool)
        for match in self._special.finditer(text):
            splits[match.start() + 1 : match.end()] = False
            fallback[match.start()] = splits[match.end()] = is_start[match.end()] = True
        # A contraction applies only at the start of a piece; the letters after it start a new piece.
        for start, end in map(re.Match.span, _CONTRACTION.finditer(text)):
            fallback[start] |= is_start[start] or ambiguous[start]
            if splits[start] and not ambiguous[end]:
                splits[end] = is_start[end] = True

        deltas = np.zeros(len(text), np.int16)
        non_space = ~is_space
        deltas[non_space] = self._piece_steps(
            normalised[non_space], np.flatnonzero(is_start[non_space])
        )
        splits = np.flatnonzero(splits)
        end_indices = np.unique(
            splits.searchsorted(np.flatnonzero(fallback | unstable), "right")
        )
        for span in map(
            slice, splits[end_indices - 1].tolist(), splits[end_indices].tolist()
        ):
            expected = normalised[span].tobytes().decode("utf-32-le")
            if fallback[span].any() or self._normalise(text[span]) != expected:
                deltas[span] = self._odd_steps(text[span])
        return deltas


class PrefixCounter:
    """Prefix token counter, serialised as tokenizer JSON. Each worker builds its tables lazily."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _finder(self) -> _TokenDeltaFinder:
        return _TokenDeltaFinder(self._definition)

    def prefix_counts(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts. A prepended space represents the empty prefix."""
        sizes = pc.utf8_length(texts).to_numpy() + 1
        deltas = self._finder.steps(" ".join(["", *texts.to_pylist(), ""]))
        counts = np.cumsum(deltas[:-1], dtype=np.int32)
        return list_array(
            counts - counts[np.cumsum(sizes) - sizes].repeat(sizes), sizes
        )


def prefix_token_counts(
    spark: SparkSession, tokenizer_file: str | Path, text: Column
) -> Column:
    """Return an array column where index ``i`` is the token count of the first ``i`` code points.

    Indices are zero-based. Counts match the ``tokenizers`` library with ``add_special_tokens=False``;
    a special token in the text counts as one. Null text is treated as empty and returns ``[0]``. Each
    row is processed in full and independently, so duplicate rows and other columns have no effect.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
        raise ValueError(f"{tokenizer_file} is not a BPE vocabulary with word ends")
    broadcast_counter = broadcast_object(spark, PrefixCounter(tokenizer_json))

    @F.arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.fill_null("") for batch in batches):
            for chunk in slices_by_weight(
                pc.binary_length(texts).to_numpy() + 1, BATCH_BYTES
            ):
                yield broadcast_counter.value.prefix_counts(texts[chunk])

    return prefix_counts(text)


def token_count(counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1).cast("long")


def max_prefix_length(counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens; null for a negative budget.

    Appending a character can lower the count, so this may be past where the budget is first exceeded.
    """
    valid_lengths = F.transform(
        counts, lambda count, length: F.when(count <= budget, length)
    )
    return F.when(token_count(counts) <= budget, F.size(counts) - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate_to_budget(text: Column, counts: Column, budget: Column | int) -> Column:
    """Truncate ``text`` to the longest prefix that fits the token budget."""
    return F.substring(text, 1, max_prefix_length(counts, budget))
