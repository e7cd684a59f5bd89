"""Byte-pair encoding (BPE): repeatedly merge the leftmost lowest-ranked pair in each word."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from bookgauge.llm.ragged import RaggedArray

# Words up to this length are merged in a vectorised loop, one merge per word per iteration. That
# is quadratic in word length, so longer words use a heap, which gives the same result.
SHORT_WORD_LENGTH = 48


def reassemble(parts: Sequence[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
    """Concatenate `(row indices, rows)` parts and restore the original row order."""
    values = np.concatenate([rows.values for _, rows in parts])
    combined = RaggedArray.of_lengths(
        values, np.concatenate([rows.lengths for _, rows in parts])
    )
    return combined.take(
        np.concatenate([indices for indices, _ in parts]).argsort(kind="stable")
    )


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules as parallel arrays: sorted `left << 32 | right` keys, ranks and merged ids."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(
        cls, merges: Sequence[Sequence[str]], vocab: Mapping[str, int]
    ) -> MergeTable:
        """Build the table from token pairs listed in rank order."""
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        merged_ids = np.array([vocab[left + right] for left, right in merges], np.int64)
        order = np.argsort(pairs)
        return cls(pairs[order], order, merged_ids[order])

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply the merge rules to non-empty words of byte-level ids and return their token ids."""
        is_short = words.lengths <= SHORT_WORD_LENGTH
        long_indices = np.flatnonzero(~is_short)
        merged = [
            self._merge_with_heap(word.tolist())
            for word in words.take(long_indices).rows()
        ]
        values = np.array([token_id for ids in merged for token_id in ids], np.int64)
        finished = [
            (long_indices, RaggedArray.of_lengths(values, [len(ids) for ids in merged]))
        ]

        word_indices = np.flatnonzero(is_short)
        words = words.take(word_indices)
        rules = self._find(words.values, np.arange(len(words.values)))
        while len(word_indices):
            positions = self._next_merges(words, rules)
            done = np.flatnonzero(positions < 0)
            active = np.flatnonzero(positions >= 0)
            finished.append((word_indices[done], words.take(done)))
            keep_mask = np.repeat(positions >= 0, words.lengths)
            positions = positions[active]
            keep_mask[positions + 1], words.values[positions] = (
                False,
                self.results[rules[positions]],
            )
            merge_offsets = positions - words.starts[active]
            words = RaggedArray.of_lengths(
                words.values[keep_mask], words.lengths[active] - 1
            )
            word_indices = word_indices[active]
            rules = rules[keep_mask]
            for changed in (
                words.starts + merge_offsets - 1,
                words.starts + merge_offsets,
            ):
                rules[changed] = self._find(words.values, changed)
        return reassemble(finished)

    def _find(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the rule index for the pair starting at each position, or -1 if there is none."""
        pairs = ids[positions] << 32 | ids.take(positions + 1, mode="wrap")
        indices = np.minimum(self.pairs.searchsorted(pairs), len(self.pairs) - 1)
        return np.where(self.pairs[indices] == pairs, indices, -1)

    def _next_merges(self, words: RaggedArray, rules: np.ndarray) -> np.ndarray:
        """Return the position of each word's next merge, or -1 if there is none."""
        sentinel_rank = len(self.pairs)
        ranks = np.append(self.ranks, sentinel_rank)[rules]
        ranks[words.offsets[1:] - 1] = sentinel_rank
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), words.starts)
        return np.where(best >> 32 < sentinel_rank, best & 0xFFFFFFFF, -1)

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        sentinel = -1
        ids = [sentinel, *ids, sentinel]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            if rule := self._rules.get(pair):
                heapq.heappush(heap, (rule[0], pos, pair, rule[1]))

        for pos in range(1, len(ids) - 1):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged_id = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ids[pos] << 32 | ids[right_pos] == pair:
                ids[pos], ids[right_pos] = merged_id, sentinel
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id != sentinel]

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.results.tolist()))
        )
