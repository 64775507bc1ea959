"""Naive Bayes language model over hashed UTF-8 byte trigrams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import arrays
from wardcast.llm.counting import count_slots
from wardcast.llm.frames import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLOT_BITS = 16
_N_SLOTS = 1 << _SLOT_BITS
# Smoothing: the fraction of a language's probability mass spread uniformly over all hash slots.
_NOISE = 0.01


def language_code(tag_col: str) -> Column:
    """Extract the lowercase primary subtag, such as "pt" from "pt-BR", or null if absent."""
    return F.nullif(
        F.regexp_extract(F.lower(text_or_empty(tag_col)), "[a-z]+", 0), F.lit("")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of the trigrams centred on each letter, and per-text offsets into them.

    Case is ignored, and non-letter ASCII characters are treated as spaces.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = arrays.utf8_buffers(padded)
    is_letter = (data > 127) | ((data >= ord("a")) & (data <= ord("z")))
    letters = (data * is_letter).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    positions = np.flatnonzero(is_letter[1:-1])
    slots = trigrams[positions] * np.uint32(arrays.GOLDEN >> 32) >> (32 - _SLOT_BITS)
    return slots.astype(np.int64), np.searchsorted(positions, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model. ``log_probabilities`` has a row per language and a column per hash slot."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def classes(self) -> list[str]:
        """The languages followed by the "und" fallback class, which is uniform over trigrams."""
        return [*self.languages, UNDETERMINED]

    @classmethod
    def train(
        cls, labelled: DataFrame, text_col: str = "text", label_col: str = "lang"
    ) -> "LanguageModel":
        """Fit the model by counting the trigrams of all labelled rows in one pass."""
        train_df = labelled.select(
            text_or_empty(text_col).alias("text"),
            language_code(label_col).alias("language"),
        ).where(F.col("language") != UNDETERMINED)
        language_rows = (
            train_df.select("language")
            .distinct()
            .orderBy("language")
            .take(MAX_LANGUAGES + 1)
        )
        languages = tuple(row.language for row in language_rows)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")
        if not languages:
            return cls((), np.zeros((0, _N_SLOTS), np.float32))

        def compute_slots(batch: pa.RecordBatch) -> np.ndarray:
            slots, offsets = _hash_trigrams(batch["text"])
            language_idx = pc.index_in(
                batch["language"], pa.array(languages)
            ).to_numpy()
            return slots + np.repeat(language_idx * _N_SLOTS, np.diff(offsets))

        counts = count_slots(
            train_df, compute_slots, len(languages) * _N_SLOTS
        ).reshape(-1, _N_SLOTS)
        frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        return cls(
            languages,
            np.float32(np.log((1 - _NOISE) * frequencies + _NOISE / _N_SLOTS)),
        )

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of the text's log-likelihood per class, shifted so the maximum is 0.

        Text without letters has zero likelihood in every class except the last ("und").
        """
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def score_batch(texts: pa.Array) -> pa.Array:
            slots, offsets = _hash_trigrams(texts)
            trigram_counts = np.diff(offsets)
            nonempty_idx = np.flatnonzero(trigram_counts)
            scores = np.full((len(texts), len(broadcast_log_probs.value) + 1), -np.inf)
            for language_idx, log_probs in enumerate(broadcast_log_probs.value):
                scores[nonempty_idx, language_idx] = np.add.reduceat(
                    log_probs[slots], offsets[nonempty_idx]
                )
            scores[:, -1] = -math.log(_N_SLOTS) * trigram_counts
            # Each letter appears in three trigrams, so divide by 3 to avoid overcounting evidence.
            scores = (scores - scores.max(1, keepdims=True)) / 3
            return arrays.list_array(scores.ravel(), np.full(*scores.shape))

        @F.arrow_udf("array<double>")
        def log_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(score_batch, arrays.split_text_arrays(batches))

        return log_likelihoods(text)
