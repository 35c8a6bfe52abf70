"""A run-length Burrows-Wheeler transform (BWT) index, built by each task over its shard of passages.

Like the r-index (Gagie, Navarro and Prezza, 2018), it stores a few values per run of equal symbols, including
the suffix-array sample at a run's end. Repetitive text has few runs. Matching statistics are computed in two
passes, as in Bannai, Gagie and I (2020): positions by streaming through the index, then lengths.
"""

from dataclasses import dataclass

import numpy as np

from decklens.llm.tokens import Lists, uint64_windows, find_run_boundaries

# Alphabet order: the end-of-text sentinel, the separator between passages, then the byte values.
SENTINEL, SEPARATOR, FIRST_BYTE = 0, 1, 2
SYMBOL_BITS = 9


@dataclass(frozen=True)
class RunLengthIndex:
    """A BWT index whose rows are the sorted suffixes of `text`, which reserves a separator position after each passage."""

    text: Lists
    run_starts: np.ndarray
    # LF mapping of each run's first row: the row of the suffix that starts one symbol earlier.
    run_targets: np.ndarray
    # Suffix-array sample at the end of the previous run of the same symbol, or else of the preceding symbol's last run.
    previous_ends: np.ndarray
    # The row of each passage's separator, and the text position of the preceding row.
    entry_rows: np.ndarray
    entry_samples: np.ndarray

    @classmethod
    def build(cls, passages: Lists) -> "RunLengthIndex":
        text = Lists.of_sizes(
            np.insert(passages.values, passages.offsets[1:], 0), passages.sizes() + 1
        )
        symbols = text.values.astype(np.int16) + FIRST_BYTE
        separators = text.offsets[1:] - 1
        symbols[separators], symbols[-1] = SEPARATOR, SENTINEL
        suffixes, rows = _sort_suffixes(symbols)
        bwt = symbols[suffixes - 1]
        boundaries = find_run_boundaries(bwt)
        run_order = np.argsort(bwt[boundaries[:-1]], kind="stable")
        lengths = np.diff(boundaries)[run_order]
        targets, previous_ends = np.empty((2, len(lengths)), np.int64)
        targets[run_order] = np.cumsum(lengths) - lengths
        previous_ends[run_order] = np.roll(suffixes[boundaries[1:] - 1][run_order], 1)
        return cls(
            text,
            boundaries[:-1],
            targets,
            previous_ends,
            rows[separators],
            suffixes[rows[separators] - 1],
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        Matches stop at passage boundaries. All occurrences of a string are linked by matches at least as long as it.
        """
        match_positions, is_sampled = self._stream()
        sampled_positions = np.flatnonzero(is_sampled)
        ends = sampled_positions + self._common_lengths(
            sampled_positions, match_positions[sampled_positions]
        )
        return match_positions, np.repeat(
            ends, np.diff(sampled_positions, prepend=-1)
        ) - np.arange(len(match_positions))

    def first_occurrences(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a substring of `length` bytes occurs for the first time."""
        match_positions, match_lengths = self.matching_statistics()
        positions = np.arange(len(match_positions))
        roots = np.where(match_lengths >= length, match_positions, positions)
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        earliest = positions.copy()
        np.minimum.at(earliest, roots, positions)
        return (earliest[roots] == positions) & (self._bytes_left() >= length)

    def _stream(self) -> tuple[np.ndarray, np.ndarray]:
        """Scan all passages backwards in lockstep, extending matches within a run and resetting to a sample at its start."""
        longest_first = np.argsort(-self.text.sizes())
        sizes = self.text.sizes()[longest_first]
        position = self.text.offsets[1:][longest_first] - 1
        row = self.entry_rows[longest_first]
        match_position = self.entry_samples[longest_first]
        match_positions = np.zeros(len(self.text.values), np.int64)
        is_sampled = np.ones(len(self.text.values), bool)
        for n_active in np.searchsorted(-sizes, -np.arange(1, sizes[0])).tolist():
            run = np.searchsorted(self.run_starts, row[:n_active], "right") - 1
            offset = row[:n_active] - self.run_starts[run]
            row = self.run_targets[run] + offset
            position = position[:n_active] - 1
            is_run_start = offset == 0
            match_position = (
                np.where(
                    is_run_start, self.previous_ends[run], match_position[:n_active]
                )
                - 1
            )
            match_positions[position], is_sampled[position] = (
                match_position,
                is_run_start,
            )
        return match_positions % len(match_positions), is_sampled

    def _bytes_left(self) -> np.ndarray:
        return np.repeat(self.text.offsets[1:] - 1, self.text.sizes()) - np.arange(
            len(self.text.values)
        )

    def _common_lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        windows = uint64_windows(self.text.values.tobytes())
        bytes_left = self._bytes_left()
        lengths = np.minimum(bytes_left[first], bytes_left[second])
        offset = 0
        pending = np.flatnonzero(lengths)
        while len(pending):
            difference = (
                windows[first[pending] + offset] ^ windows[second[pending] + offset]
            )
            equal_bytes = (
                np.bitwise_count(~difference & difference - np.uint64(1)).astype(
                    np.int64
                )
                // 8
            )
            upper_bounds = np.where(
                difference == 0,
                lengths[pending],
                np.minimum(lengths[pending], offset + equal_bytes),
            )
            lengths[pending], offset = upper_bounds, offset + 8
            pending = pending[upper_bounds > offset]
        return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse. Each prefix-doubling round sorts only the suffixes that are still tied."""
    prefix_length = 63 // SYMBOL_BITS
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(prefix_length):
        keys = keys << SYMBOL_BITS | np.roll(symbols, -shift)
    suffixes = positions = np.argsort(keys)
    keys = keys[suffixes]
    rows = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int32)
    while True:
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        ranks[positions] = group_ranks = np.maximum.accumulate(
            rows * is_group_start[:-1]
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(tied):
            suffixes[ranks] = np.arange(len(symbols))
            return suffixes, ranks
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] << 32 | ranks[prefix_length:][positions]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        positions = positions[order]
        prefix_length = 2 * prefix_length
