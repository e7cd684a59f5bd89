"""A word-to-ids lexicon stored as a memory-mapped minimal acyclic finite-state transducer (FST).

Words share the states of their common prefixes and suffixes. Ids are pushed to the earliest arc at
which they are unambiguous, so suffixes with the same remaining ids share states (Mihov and Maurel,
2001). A word's ids are the concatenated outputs of the arcs along its path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np

from bookgauge.llm.ragged import RaggedArray

# End-of-word marker that labels the last arc of every word. This byte never occurs in UTF-8.
END = 0xFF

Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build the minimal transducer and serialize it as little-endian 64-bit integers.

    Layout: the start state and the number of arcs; the arc keys (`256 * state + byte`) in
    ascending order; the arc targets; each arc's offset into the ids; and finally the ids.
    """
    state_registry: dict[tuple, int] = {(): 0}

    def build_state(entries: list[Entry], depth: int) -> tuple[int, tuple[int, ...]]:
        """Return the state after the entries' shared bytes and the common prefix of their ids."""
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth]):
            child_entries = list(group)
            target, ids = (
                (0, child_entries[0][1])
                if byte == END
                else build_state(child_entries, depth + 1)
            )
            arcs.append((byte, target, ids))
        prefix_ids = commonprefix([ids for _, _, ids in arcs]) if depth else ()
        signature = tuple(
            (byte, target, ids[len(prefix_ids) :]) for byte, target, ids in arcs
        )
        return state_registry.setdefault(signature, len(state_registry)), prefix_ids

    entries = sorted((word + bytes([END]), tuple(ids)) for word, ids in lexicon.items())
    start_state, _ = build_state(entries, 0)
    arcs = [
        (256 * state + byte, *rest)
        for state_arcs, state in state_registry.items()
        for byte, *rest in state_arcs
    ]
    sections = (
        [start_state, len(arcs)],
        [key for key, _, _ in arcs],
        [target for _, target, _ in arcs],
        np.cumsum([0, *(len(ids) for _, _, ids in arcs)]),
        [token_id for _, _, ids in arcs for token_id in ids],
    )
    return b"".join(np.array(section, "<i8").tobytes() for section in sections)


@dataclass(frozen=True)
class Transducer:
    """Array views over a memory-mapped file whose pages are shared by all workers on a machine."""

    first: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a file produced by `compile_lexicon`."""
        data = np.asarray(np.memmap(path, "<i8", "r"))
        start_state, num_arcs = data[:2]
        keys, targets, offsets, ids = np.split(
            data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        return cls(int(start_state), keys, targets, RaggedArray(ids, offsets))

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up words given as bytes; return a mask of the words found and those words' ids."""
        words = words.append(END)
        path_arcs = np.full(len(words.values), -1)
        positions = words.starts if len(self.keys) else words.starts[:0]
        states = np.full(len(positions), self.first)
        while len(positions):
            symbols = words.values[positions]
            lookup_keys = 256 * states + symbols
            arcs = np.minimum(self.keys.searchsorted(lookup_keys), len(self.keys) - 1)
            has_arc = self.keys[arcs] == lookup_keys
            path_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (symbols != END)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        is_found = path_arcs[words.offsets[1:] - 1] >= 0
        paths = RaggedArray(path_arcs, words.offsets).take(np.flatnonzero(is_found))
        return is_found, paths.expand(self.outputs)
