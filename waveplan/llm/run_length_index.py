"""Run-length encoded Burrows-Wheeler transform (BWT) with run-end samples and streaming matching statistics.

This is the r-index of Gagie, Navarro and Prezza (JACM 2020), which stores a few integers per BWT run instead of a full
suffix array. Streaming follows Boucher et al. ("PHONI", DCC 2021). Each task holds one index, on the order of a
thousand phrases, and traverses all of them backwards in lockstep.
"""

from collections.abc import Sequence

import numpy as np

from waveplan.llm.phrases import view_as_uint64_windows

# Symbol encoding: 0 is padding past the end of the text, 1 is the phrase separator, and byte b is encoded as b + 2.
_SEPARATOR = 1
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunLengthIndex:
    """An index over concatenated non-empty phrases, each followed by a separator. `starts` holds their offsets."""

    def __init__(self, phrases: Sequence[bytes]):
        lengths = np.array([len(phrase) for phrase in phrases])
        separator_offsets = np.cumsum(lengths + 1) - 1
        self.starts = separator_offsets - lengths
        self.size = int(separator_offsets[-1]) + 1
        self._left_in_phrase = (
            np.repeat(separator_offsets, lengths + 1) - np.arange(self.size)
        ).astype(np.int32)
        data = b"\0".join(phrases) + bytes(8)
        self._words = view_as_uint64_windows(data)
        symbols = np.frombuffer(data, np.uint8, self.size).astype(np.int16) + 2
        symbols[separator_offsets] = _SEPARATOR

        suffix_array = _sort_suffixes(symbols)
        bwt = symbols[suffix_array - 1]
        self._separator_rows = suffix_array[: len(phrases)].copy()
        is_run_head = np.diff(bwt, prepend=0) != 0
        run_heads = np.flatnonzero(is_run_head)
        self._head_bits = np.packbits(
            np.pad(is_run_head, (0, -self.size % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = np.searchsorted(run_heads, np.arange(0, self.size, 64))

        # LF mapping sends each run to consecutive rows. A stable sort by symbol orders the runs by those target rows.
        lf_order = np.argsort(bwt[run_heads], kind="stable")
        first_rows = run_heads[lf_order]
        run_lengths = np.diff(run_heads, append=self.size)[lf_order]
        run_symbols = bwt[first_rows]
        end_samples = suffix_array[first_rows + run_lengths - 1]
        end_samples[run_symbols == _SEPARATOR] = self._separator_rows[-1] + 1
        lf_targets = np.where(
            run_symbols == _SEPARATOR, -1, np.cumsum(run_lengths) - run_lengths
        )
        has_same_symbol = np.diff(run_symbols, prepend=0) == 0
        self._runs = np.empty((len(run_heads), 4), np.int32)
        self._runs[lf_order] = np.column_stack(
            [first_rows, lf_targets, np.roll(end_samples, 1), has_same_symbol]
        )

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._runs)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match with a lexicographically smaller suffix.

        Matches stop at phrase boundaries. Within a run, both suffixes have the same preceding symbol, so the match
        extends by one. At a run head it restarts from the end sample of the previous run in LF order.
        """
        pointers = np.zeros(self.size, np.int32)
        lengths = np.zeros(self.size, np.int32)
        position = self._separator_rows
        row, pointer, length = (
            np.arange(len(position)),
            np.roll(position, 1),
            np.zeros(len(position), np.int64),
        )
        while len(row):
            run_head, lf_target, prev_sample, has_same_symbol = self._runs.take(
                self._run_of(row), axis=0
            ).T
            if (finished := lf_target < 0).any():
                row, position, pointer, length = (
                    values[~finished] for values in (row, position, pointer, length)
                )
                continue
            mismatches = np.flatnonzero(row == run_head)
            pointer[mismatches] = new_pointers = prev_sample[mismatches].astype(
                np.int64
            )
            max_lengths = np.where(has_same_symbol[mismatches], length[mismatches], -1)
            length[mismatches] = self._common_prefix(
                position[mismatches], new_pointers, max_lengths
            )

            row, position, pointer, length = (
                row - run_head + lf_target,
                position - 1,
                pointer - 1,
                length + 1,
            )
            pointers[position], lengths[position] = pointer, length
        return pointers, lengths

    def first_occurrences(self, window_size: int) -> np.ndarray:
        """Return a boolean mask of the positions where a substring of `window_size` bytes first occurs.

        Equal substrings are adjacent in suffix order, so matches of at least `window_size` link all their occurrences.
        """
        pointers, lengths = self.matching_statistics()
        positions = np.arange(self.size)
        matched = np.flatnonzero(lengths >= window_size)
        roots = np.where(lengths >= window_size, pointers, positions)
        active = matched
        while len(active):
            roots[active] = roots[roots[active]]
            active = active[lengths[roots[active]] >= window_size]
        earliest = positions.copy()
        np.minimum.at(earliest, roots[matched], matched)
        return (self._left_in_phrase >= window_size) & (earliest[roots] == positions)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's run index using a rank query on the run-head bit vector."""
        word_indices = rows >> 6
        return (
            self._runs_before[word_indices]
            + np.bitwise_count(
                self._head_bits[word_indices] << (~rows & 63).view(np.uint64)
            )
            - 1
        )

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair in bytes, capped at `max_lengths`.

        Separators are stored as zero bytes but must not match a literal zero byte.
        """
        max_lengths = np.minimum(
            max_lengths, self._left_in_phrase.take(right, mode="clip")
        )
        lcp = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths > 0)
        while len(active):
            offsets = lcp[active]
            diff_bits = (
                self._words[left[active] + offsets]
                ^ self._words[right[active] + offsets]
            )
            lcp[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
            active = active[(diff_bits == 0) & (lcp[active] < max_lengths[active])]
        return np.minimum(lcp, max_lengths)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    prefix_length = _SYMBOLS_PER_KEY
    keys = np.zeros(size, np.int64)
    for shift in range(min(prefix_length, size)):
        keys <<= _SYMBOL_BITS
        keys[: size - shift] |= symbols[shift:]
    suffix_array = np.arange(size)
    rows = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(rows):
        order = np.argsort(keys)
        tied = suffix_array[rows] = suffix_array[rows][order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[tied] = np.maximum.accumulate(rows * is_group_start) + 1
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied] << 32 | ranks[np.minimum(tied + prefix_length, size)]
        prefix_length *= 2
    return suffix_array
