"""Blocked Bloom filters built and probed using only Spark SQL functions.

Each key sets four bits of one 64-bit word, one per 16-bit lane, so a probe is a single lookup in a
broadcast table of words. The table is capped at ``max_words`` rows. Exceeding the filter's
capacity raises the false positive rate but never causes false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.frames import column, join_lookup, unused_column_name
from wardcast.session import materialize_as_parquet

BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MIN_WORDS, MAX_WORDS = 1 << 12, 1 << 23


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _filter_word_count(n_keys: int, max_words: int) -> int:
    target_words = max(_next_power_of_two(n_keys // KEYS_PER_WORD), MIN_WORDS)
    return min(target_words, 1 << (max_words.bit_length() - 1))


def _word(key_hash: Column, n_words: int) -> Column:
    return F.shiftrightunsigned(key_hash, 16).bitwiseAND(n_words - 1)


def _bit_mask(key_hash: Column) -> Column:
    def lane_mask(lane: int) -> Column:
        position = (
            F.shiftright(key_hash, 4 * lane).bitwiseAND(15).cast("int") + 16 * lane
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(lane_mask, range(BITS_PER_KEY))
    )


def _build_word_masks(df: DataFrame, key: Column, n_words: int) -> DataFrame:
    key_hash = F.col("hashed")
    return df.select(F.xxhash64(key).alias("hashed")).select(
        _word(key_hash, n_words).alias("word"), _bit_mask(key_hash).alias("bits")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A sparse filter of ``n_words`` words; ``words`` has a ``(word, bits)`` row per non-zero word."""

    words: DataFrame
    n_words: int

    @classmethod
    def _folded(cls, masks_df: DataFrame, n_words: int) -> "BloomFilter":
        word_idx = F.col("word").bitwiseAND(n_words - 1).alias("word")
        return cls(
            masks_df.groupBy(word_idx).agg(F.bit_or("bits").alias("bits")), n_words
        )

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing all keys in ``df``."""
        n_words = _filter_word_count(df.count(), max_words)
        return cls._folded(_build_word_masks(df, key, n_words), n_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of duplicate keys without grouping by key.

        All keys are inserted into an oversized filter that stays distributed. Bits set twice
        appear in the OR aggregate but not in the XOR. If that does not account for every insertion
        into a word, some bit was set at least three times, so the whole word is retained. The few
        remaining words are folded into a filter small enough to broadcast.
        """
        set_bits = F.bit_or("bits")
        odd_bits = F.bit_xor("bits")
        even_bits = set_bits.bitwiseXOR(odd_bits)
        counts_match = F.bit_count(odd_bits) + 2 * F.bit_count(
            even_bits
        ) == BITS_PER_KEY * F.count("*")
        n_words = _next_power_of_two(2 * df.count())
        duplicate_masks_df = materialize_as_parquet(
            _build_word_masks(df, key, n_words)
            .groupBy("word")
            .agg(F.when(counts_match, even_bits).otherwise(set_bits).alias("bits"))
            .where(F.bit_count("bits") >= BITS_PER_KEY)
        )
        return cls._folded(
            duplicate_masks_df,
            _filter_word_count(2 * duplicate_masks_df.count(), min(n_words, max_words)),
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        hash_col, word_col, bits_col = (
            unused_column_name(df, base) for base in ("hashed", "word", "bits")
        )
        words_df = F.broadcast(self.words.toDF(word_col, bits_col))
        probed_df = df.withColumn(hash_col, F.xxhash64(key)).join(
            words_df, _word(F.col(hash_col), self.n_words) == F.col(word_col), "left"
        )
        key_mask = _bit_mask(F.col(hash_col))
        # A null-rejecting predicate would turn this into an inner join and hash each row again.
        might_contain = (
            F.coalesce(F.col(bits_col), F.lit(0))
            .bitwiseAND(key_mask)
            .eqNullSafe(key_mask)
        )
        return tuple(
            probed_df.where(cond).drop(hash_col, word_col, bits_col)
            for cond in (might_contain, ~might_contain)
        )


def apply_bloom_filter(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in the first column of ``lookup_df``, without shuffling ``df``.

    The result may include false positives.
    """
    return BloomFilter.of(lookup_df, column(lookup_df.columns[0])).split(df, key)[0]


def bloom_join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Run ``join_lookup`` with a Bloom prefilter, for joins where few rows match.

    Rows rejected by the filter get a null value and are not shuffled.
    """
    candidates_df, unmatched_df = BloomFilter.of(
        lookup_df, column(lookup_df.columns[0])
    ).split(df, key)
    null_value = F.lit(None).cast(lookup_df.schema[1].dataType)
    return join_lookup(candidates_df, key, lookup_df, output_col).union(
        unmatched_df.withColumn(output_col, null_value)
    )
