"""A suffix automaton over the substrings of one text, used to greedily parse other texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A byte that never occurs in UTF-8. It pads shorter sequences and is skipped during parsing.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton with transitions in three parallel arrays. State 0 is the empty string."""

    states: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton (at most 2n states) with Blumer et al.'s (1985) online algorithm."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = transitions[state][symbol]
            if lengths[next_state] == lengths[state] + 1:
                suffix_links[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
        return cls(
            len(transitions),
            np.repeat(
                np.arange(len(transitions), dtype=np.int32),
                [len(edges) for edges in transitions],
            ),
            np.array([symbol for edges in transitions for symbol in edges], np.uint8),
            np.array(
                [target for edges in transitions for target in edges.values()], np.int32
            ),
        )

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of `byte_matrix`.

        A byte that does not occur in the automaton's text counts as its own phrase. Parsing is
        vectorized across columns.
        """
        table, byte_to_column, dead_state_entry = self._steps()
        entries = np.full(byte_matrix.shape[1], dead_state_entry, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for symbols in byte_matrix:
            entries = table.take((entries >> 1) + byte_to_column.take(symbols))
            phrase_counts += entries & 1
        return phrase_counts

    def _steps(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense transition table in which a missing transition starts a new phrase.

        Each entry is twice the offset of the next state's row, plus one if a new phrase starts. An
        extra dead state has no transitions, and two extra columns handle unknown bytes and padding.
        """
        alphabet = self.symbols[self.sources == 0]
        num_columns = len(alphabet) + 2
        byte_to_column = np.full(256, len(alphabet), np.int32)
        byte_to_column[alphabet], byte_to_column[PADDING] = (
            np.arange(len(alphabet)),
            num_columns - 1,
        )
        state_entries = 2 * num_columns * np.arange(self.states + 1, dtype=np.int32)

        restart_entries = np.full(num_columns, state_entries[-1], np.int32)
        restart_entries[: len(alphabet)] = state_entries[
            self.targets[self.sources == 0]
        ]
        table = np.tile(restart_entries + 1, (len(state_entries), 1))
        table[self.sources, byte_to_column[self.symbols]] = state_entries[self.targets]
        table[:, -1] = state_entries
        return table.ravel(), byte_to_column, state_entries[-1]
