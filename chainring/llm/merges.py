"""Byte-pair encoding (BPE) merges as a streaming transducer with bounded lookahead.

The merge list bounds how far back a new symbol can change earlier tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). A token that ends at least that far before the last symbol read
is stable and can be emitted, so a word of any length can be tokenized with a fixed-size buffer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np

from chainring.functions.draws import GOLDEN_GAMMA

_SLOT_BITS = 18


class _PairRanks:
    """Vectorized lookup of merge ranks for token pairs. Rules are sorted by hash and indexed by its high bits."""

    def __init__(
        self, ranks_by_left: Sequence[dict[int, int]], no_merge_rank: int
    ) -> None:
        rules = [
            (left, *rule)
            for left, rank_by_right in enumerate(ranks_by_left)
            for rule in rank_by_right.items()
        ]
        left_ids, right_ids, ranks = np.array(rules, np.int32).reshape(-1, 3).T
        keys = self._key(left_ids, right_ids)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._ranks = np.append(ranks[order], np.int32(no_merge_rank))
        self._firsts = np.searchsorted(
            self._keys, np.arange(2**_SLOT_BITS, dtype=np.uint64) << 64 - _SLOT_BITS
        )

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = self._key(left_ids, right_ids).ravel()
        indices = self._firsts.take((keys >> 64 - _SLOT_BITS).view(np.int64))
        pending = np.flatnonzero(self._keys.take(indices) < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys.take(indices[pending]) < keys[pending]]
        return np.where(
            self._keys.take(indices) == keys, self._ranks.take(indices), self._ranks[-1]
        ).reshape(left_ids.shape)

    @staticmethod
    def _key(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        # The multiplier is odd, so distinct pairs never collide.
        return (left_ids.astype(np.int64) << 32 | right_ids).view(
            np.uint64
        ) * GOLDEN_GAMMA


class MergeTransducer:
    """Converts a word's symbols to tokens using ``(left, right, merged)`` rules. Earlier rules take priority."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], vocab_size: int) -> None:
        self._merged = [merged for _, _, merged in rules]
        self._rank_after: list[dict[int, int]] = [{} for _ in range(vocab_size)]
        self._widths = [1] * vocab_size
        last_rank_by_token = {merged: rank for rank, merged in enumerate(self._merged)}
        for rank, (left, right, merged) in enumerate(rules):
            if (
                max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
                >= rank
            ):
                raise ValueError(
                    f"Merge {rank} uses a token that a later merge makes, so no lookahead is sufficient."
                )
            self._rank_after[left][right] = rank
            self._widths[merged] = self._widths[left] + self._widths[right]
        self._pair_ranks = _PairRanks(self._rank_after, len(rules))
        self._merged_by_rank = np.array(self._merged, np.int32)
        self.lookahead = self._sufficient_lookahead(rules)
        self.buffer_size = 2 * (self.lookahead + max(self._widths))

    def _sufficient_lookahead(self, rules: Sequence[tuple[int, int, int]]) -> int:
        """Return the maximum number of trailing symbols whose tokenization can change with further input.

        ``max_lookback[token]`` is the furthest from the end of the input that an unstable token can start.
        If a rule's right token is unstable, so are its left token and the merged token. Rules apply in
        rank order, so a single pass covers every such dependency chain.
        """
        max_lookback = [0] * len(self._widths)
        for left, right, merged in rules:
            max_lookback[left] = max(
                max_lookback[left], max_lookback[right] + self._widths[left]
            )
            max_lookback[merged] = max(max_lookback[merged], max_lookback[left])
        return max(max_lookback)

    def stream(self, symbols: Iterable[int]) -> Iterator[list[int]]:
        """Yield a word's tokens in chunks, emitting the stable tokens each time the buffer fills."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.buffer_size))
        while len(buffer) == self.buffer_size:
            tokens = self.merge(buffer.copy())
            n_pending = 0
            while n_pending < self.lookahead:
                n_pending += self._widths[tokens.pop()]
            yield tokens
            del buffer[: self.buffer_size - n_pending]
            buffer += islice(symbols, self.buffer_size - n_pending)
        yield self.merge(buffer)

    def merge(self, tokens: list[int]) -> list[int]:
        """Merge a buffer in place as a complete word, applying the lowest rank first and the leftmost on ties."""
        ranks_by_left = self._rank_after
        merged = self._merged
        no_merge_rank = len(merged)
        ranks = [
            ranks_by_left[left].get(right, no_merge_rank)
            for left, right in pairwise(tokens)
        ]
        while ranks and (rank := min(ranks)) < no_merge_rank:
            position = ranks.index(rank)
            tokens[position] = token = merged[rank]
            del tokens[position + 1], ranks[position]
            if position:
                ranks[position - 1] = ranks_by_left[tokens[position - 1]].get(
                    token, no_merge_rank
                )
            if position < len(ranks):
                ranks[position] = ranks_by_left[token].get(
                    tokens[position + 1], no_merge_rank
                )
        return tokens

    def merge_all(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized ``merge`` over concatenated short words, returning flat tokens and per-word counts.

        Words with the same token count are batched. Each merge shortens them by one, moving them to the next batch.
        """
        starts = np.cumsum(lengths) - lengths
        no_merge_rank = len(self._merged)
        initial_ranks = self._pair_ranks.of(symbols, np.roll(symbols, -1))
        initial_ranks[starts + lengths - 1] = no_merge_rank
        output = np.full_like(symbols, -1)
        counts = np.zeros_like(lengths)
        words = starts[:0]
        tokens = symbols[:0]
        ranks = initial_ranks[:0]
        for length in range(lengths.max(initial=0), 0, -1):
            new_words = np.flatnonzero(lengths == length)
            symbol_indices = (starts[new_words, None] + np.arange(length)).ravel()
            words = np.append(words, new_words)
            tokens = np.append(tokens, symbols[symbol_indices]).reshape(-1, length)
            ranks = np.append(ranks, initial_ranks[symbol_indices]).reshape(-1, length)

            positions = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(words)), positions] == no_merge_rank
            (
                output[starts[words[is_done], None] + np.arange(length)],
                counts[words[is_done]],
            ) = (tokens[is_done], length)
            active_rows = np.flatnonzero(~is_done)
            words = words[active_rows]
            positions = positions[active_rows]
            tokens[active_rows, positions] = self._merged_by_rank[
                ranks[active_rows, positions]
            ]
            keep_mask = np.repeat(~is_done, length)
            keep_mask[active_rows * length + positions + 1] = False
            tokens = tokens.ravel()[keep_mask]
            ranks = ranks.ravel()[keep_mask]

            merged_indices = np.arange(len(words)) * (length - 1) + positions
            ranks[merged_indices] = no_merge_rank
            changed = np.append(
                merged_indices[positions > 0] - 1,
                merged_indices[positions < length - 2],
            )
            ranks[changed] = self._pair_ranks.of(tokens[changed], tokens[changed + 1])
        return output[output >= 0], counts
