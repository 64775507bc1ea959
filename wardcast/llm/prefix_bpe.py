"""Compute the BPE token count of every prefix of a piece of text by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that the pair is the encoding of its own text. Of the tokens ending at a position, exactly one is
therefore compatible with the last token of the preceding prefix, and the count at that position is
that prefix's count plus one. The vocabulary uses an end-of-word suffix, so each position is solved
twice: as an interior position of a longer piece, and as the final position of the prefix.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers.models import BPE

from wardcast.llm.arrays import GOLDEN

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + i)
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Pieces are processed in lockstep, one byte per vectorised step. The rare pieces above this limit
# are handled separately so they do not stall the batch.
_MAX_SHARED_BYTES = 512
_CACHE_BITS = 20


def _cached(
    func: Callable[[np.ndarray], np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Wrap an elementwise integer function in a fixed-size, direct-mapped cache."""
    cache_keys, cache_values = np.full((2, 1 << _CACHE_BITS), -1)

    def lookup(keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN >> (64 - _CACHE_BITS)).view(np.int64)
        values = cache_values[slots]
        misses = np.flatnonzero(cache_keys[slots] != keys)
        if len(misses):
            new_keys, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            values[misses] = func(new_keys)[inverse]
            new_idx = misses[first_idx]
            cache_keys[slots[new_idx]], cache_values[slots[new_idx]] = (
                keys[new_idx],
                values[new_idx],
            )
        return values

    return lookup


class PieceCounter:
    """Count the BPE tokens in every prefix of each piece.

    Token ids follow merge order, and id 0 is the empty token. An automaton state is the longest
    suffix of the bytes read so far that is a prefix of some token.
    """

    def __init__(self, model: BPE, settings: dict):
        self._model = model
        self._word_end = settings["end_of_word_suffix"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["merges"]
        ]
        merged_tokens = [left + right for left, right in merges]
        tokens = [
            "",
            *sorted(settings["vocab"].keys() - set(merged_tokens)),
            *merged_tokens,
        ]
        self._ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._n_tokens = len(tokens)
        self._n_unmerged = len(tokens) - len(merges)
        self._halves = np.array(
            [[self._ids[token] for token in pair] for pair in merges]
        ).T
        pair_keys = self._halves[0] * self._n_tokens + self._halves[1]
        self._pairs, self._merged = np.sort(pair_keys), self._n_unmerged + np.argsort(
            pair_keys
        )

        stems = [token.removesuffix(self._word_end) for token in tokens]
        self._tails = sorted(
            {stem[:size] for stem in stems for size in range(len(stem) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._tails)}
        self._sizes = np.array(list(map(len, stems)))
        self._shorter = np.array(
            [
                self._ending(stem[1:], token[len(stem) :])
                for stem, token in zip(stems, tokens)
            ]
        )
        self._longest = np.zeros((2, len(self._tails)), np.int64)
        self._next_states, self._fit = _cached(self._advance), _cached(self._stay_apart)

    def _ending(self, suffix: str, end_marker: str) -> int:
        """Return the id of the longest token that ``suffix + end_marker`` ends with."""
        while suffix and suffix + end_marker not in self._ids:
            suffix = suffix[1:]
        return self._ids[suffix and suffix + end_marker]

    def _advance(self, transitions: np.ndarray) -> np.ndarray:
        """Return the next state for each ``256 * state + byte`` and record its longest tokens."""
        states = []
        for transition in transitions.tolist():
            suffix = self._tails[transition >> 8] + _BYTE_TO_UNICODE[transition & 255]
            while suffix not in self._states:
                suffix = suffix[1:]
            states.append(self._states[suffix])
            self._longest[:, states[-1]] = [
                self._ending(suffix, x) for x in ("", self._word_end)
            ]
        return np.array(states)

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        """Return whether each token pair is compatible.

        Undo both tokens' merges in reverse order to check whether a merge across their boundary
        would have been applied first.
        """
        left, right = np.divmod(pair_keys, self._n_tokens)
        compatible = np.ones(len(pair_keys), bool)
        pending = np.arange(len(pair_keys))
        rank_limit = self._n_tokens
        while len(pending):
            pair_keys = left * self._n_tokens + right
            idx = self._pairs[:-1].searchsorted(pair_keys)
            compatible[pending] = (self._pairs[idx] != pair_keys) | (
                self._merged[idx] >= rank_limit
            )
            active = compatible[pending] & (np.maximum(left, right) >= self._n_unmerged)
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_child, right_child = self._halves[
                :, np.maximum(left, right) - self._n_unmerged
            ]
            rank_limit = np.maximum(left, right + 1)
            left, right = np.where(
                left > right, [right_child, right], [left, left_child]
            )
        return compatible

    def _last_tokens(
        self, tokens: np.ndarray, ends: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Replace each token with shorter suffixes until it is compatible with its predecessor."""
        pending = np.arange(len(tokens))
        while len(pending):
            candidates = tokens[pending]
            previous = last_tokens[ends[pending] - self._sizes[candidates]]
            pending = pending[self._fit(previous * self._n_tokens + candidates) == 0]
            tokens[pending] = self._shorter[tokens[pending]]
        return tokens

    def _counts_alone(self, piece: str) -> list[int]:
        @lru_cache(1 << 16)
        def is_compatible(previous: str, token: str) -> bool:
            # The model adds the end-of-word suffix to the last symbol. If that symbol is out of
            # vocabulary, like the trailing space here, both are dropped.
            text = f"{previous}{token} ".removesuffix(f"{self._word_end} ")
            return [
                x.value for x in self._model.tokenize(text)
            ] == f"{previous} {token}".split()

        def last_token_size(end: int, end_marker: str) -> int:
            candidates = (
                (size, piece[end - size : end] + end_marker)
                for size in range(1, end + 1)
            )
            return next(
                size
                for size, x in candidates
                if x in self._ids and is_compatible(last_tokens[-size], x)
            )

        last_tokens = [""]
        interior_counts = [0]
        counts = []
        for end in range(1, len(piece) + 1):
            counts.append(interior_counts[-last_token_size(end, self._word_end)] + 1)
            size = last_token_size(end, "")
            interior_counts.append(interior_counts[-size] + 1)
            last_tokens.append(piece[end - size : end])
        return counts

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the prefix token count at each byte of the pieces delimited by ``offsets``."""
        # Pad each piece with a leading slot for the empty prefix.
        sizes = np.diff(offsets)
        pad_positions = offsets[:-1] + np.arange(len(offsets) - 1)
        padded = np.insert(data, offsets[:-1], 0)
        last_tokens, interior_counts, counts = np.zeros((3, len(padded)), np.int64)
        is_long = sizes > _MAX_SHARED_BYTES
        for start, size in zip(pad_positions[is_long] + 1, sizes[is_long]):
            piece = "".join(
                map(_BYTE_TO_UNICODE.get, padded[start : start + size].tolist())
            )
            counts[start : start + size] = self._counts_alone(piece)
        ends, piece_ends = pad_positions[~is_long], (pad_positions + sizes)[~is_long]
        states = np.zeros_like(ends)
        while len(ends):
            ends = ends + 1
            states = self._next_states(states << 8 | padded[ends])
            interior_ids, final_ids = (
                self._last_tokens(x[states], ends, last_tokens) for x in self._longest
            )
            last_tokens[ends] = interior_ids
            interior_counts[ends] = (
                interior_counts[ends - self._sizes[interior_ids]] + 1
            )
            counts[ends] = interior_counts[ends - self._sizes[final_ids]] + 1
            active = ends < piece_ends
            ends, piece_ends, states = ends[active], piece_ends[active], states[active]
        return np.delete(counts, pad_positions)
