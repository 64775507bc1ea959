"""Column functions for byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.arrays import list_array, split_text_arrays
from wardcast.session import broadcast_object

# Pre-tokenisation pattern, which must match the rank files. Merges never cross pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# No pre-token extends from non-whitespace into whitespace, or from alphanumerics into punctuation.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?/。，、]")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file containing one base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split at the first safe boundary after every ``chunk_chars``, preserving tokenisation."""
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """A BPE codec serialised as plain ranks; each worker process builds its encoders lazily."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _of_texts(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _of_pieces(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def _ids(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._of_texts.encode_to_numpy(chunk, disallowed_special=())
        # A long run with no boundary can overflow tiktoken's regex stack, so pre-tokenise it here.
        pre_tokens = regex.findall(SPLIT_PATTERN, chunk)
        return np.concatenate(
            [
                self._of_pieces.encode_to_numpy(pre_token, disallowed_special=())
                for pre_token in pre_tokens
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.concatenate(
                [
                    self._ids(chunk)
                    for chunk in split_into_chunks(text, self._chunk_chars)
                ]
            )
            for text in texts.to_pylist()
        ]
        return list_array(np.concatenate(ids).astype(np.int32), list(map(len, ids)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            list_array(tokens, pc.list_value_length(ids).fill_null(0)), b""
        )


class ByteBpe:
    """Column functions for one vocabulary, which is read once and broadcast.

    Null text is treated as empty, and special tokens are encoded as ordinary text. Inputs are never
    truncated. Rows are processed independently with no shuffle, so duplicate rows and other
    columns do not affect the result.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, chunk_chars: int = CHUNK_CHARS
    ):
        if chunk_chars < 1:
            raise ValueError("chunk_chars must be positive")
        self._codec = broadcast_object(
            spark, _Codec(read_ranks(rank_file), chunk_chars)
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""

        @F.arrow_udf("array<int>")
        def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._codec.value.encode, split_text_arrays(arrays))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to raw bytes, which may end in an incomplete UTF-8 sequence.

        A null array is treated as empty; an array with a null or unknown id decodes to null.
        """

        @F.arrow_udf("binary")
        def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._codec.value.decode, arrays)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one UDF, returning a struct of ``ids`` and ``decoded`` bytes."""

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self._codec.value
            for ids in map(codec.encode, split_text_arrays(arrays)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(text)
