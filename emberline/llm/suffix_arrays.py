"""Suffix array construction and search for a single corpus shard."""

import numpy as np

from emberline.llm.arrays import mark_run_starts

# String terminator. It matches nothing, not even itself, so matches never cross string boundaries.
STOP = 0

_COMPARISON_BATCH_SIZE = 2**21


class SuffixArray:
    """A suffix array over concatenated strings of positive `symbols`, each terminated by `STOP`.

    `order` holds the start positions of the suffixes in lexicographic order.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def neighbour_prefixes(self) -> np.ndarray:
        """Return the LCP array: each suffix's common prefix length with its predecessor in `order`.

        If both suffixes are preceded by the same symbol, the value is one less than at the previous
        text position. Only the remaining (irreducible) values are computed by direct comparison.
        """
        symbols, order = self.symbols, self.order
        predecessor = np.full(len(symbols), len(symbols) - 1)
        predecessor[order[1:]] = order[:-1]
        prev_symbols = np.roll(symbols, 1)
        is_reducible = (
            (prev_symbols == prev_symbols[predecessor])
            & (prev_symbols != STOP)
            & (symbols[predecessor] != STOP)
        )
        irreducible = np.flatnonzero(~is_reducible)
        match_ends = irreducible + common_prefix_lengths(
            symbols, irreducible, symbols, predecessor[irreducible]
        )
        return np.maximum(match_ends[np.cumsum(~is_reducible)[order] - 1] - order, 0)

    def bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        upper_bound: bool = False,
    ) -> np.ndarray:
        """Run a vectorized binary search for the slices of `patterns` at `starts`.

        Returns the lower bound in `order` of the suffixes that begin with each slice, or the
        exclusive upper bound if `upper_bound` is set.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.order[middle]
            pattern_starts = starts[active]
            lcp = common_prefix_lengths(
                self.symbols, suffix_starts, patterns, pattern_starts
            )
            is_less = self.symbols[suffix_starts + lcp] < patterns[pattern_starts + lcp]
            search_right = np.where(lcp >= lengths[active], upper_bound, is_less)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest prefix of each slice that occurs in the shard."""
        if not len(self.order):
            return np.zeros(len(starts), np.int64)
        insertion_points = self.bisect(patterns, starts, lengths)
        prev_lcp, next_lcp = (
            common_prefix_lengths(
                self.symbols, self.order.take(indices, mode="clip"), patterns, starts
            )
            for indices in (insertion_points - 1, insertion_points)
        )
        return np.minimum(np.maximum(prev_lcp, next_lcp), lengths)

    def ranges(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range [low, high) of `order` that contains each slice's occurrences."""
        return self.bisect(patterns, starts, lengths), self.bisect(
            patterns, starts, lengths, True
        )


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of each suffix pair. Both arrays must end with `STOP`."""
    lcp = np.zeros(len(left_starts), np.int64)
    active, width = np.arange(len(lcp)), 2
    while active.size:
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // active.size))
        offsets = lcp[active, None] + np.arange(width)
        left_symbols = left.take(left_starts[active, None] + offsets, mode="clip")
        right_symbols = right.take(right_starts[active, None] + offsets, mode="clip")
        is_mismatch = (left_symbols != right_symbols) | (left_symbols == STOP)
        first_mismatch = is_mismatch.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | is_mismatch[:, 0]
        lcp[active] += np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch]
    return lcp


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort by prefix doubling (tripling if three ranks fit in an int64), re-sorting only ties."""
    position_bits = len(symbols).bit_length()
    stop_positions = np.flatnonzero(symbols == STOP)
    rank = np.empty(len(symbols), np.int64)
    rank[stop_positions] = np.arange(len(stop_positions))
    order, is_run_start, prefix_length = _sort_by_first_symbols(symbols, position_bits)
    order_indices = np.arange(len(order))
    tied_suffixes = order
    while True:
        rank[tied_suffixes] = keys = np.maximum.accumulate(
            order_indices * is_run_start
        ) + len(stop_positions)
        unresolved = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        if not unresolved.size:
            return order
        order_indices = order_indices[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = keys[unresolved]
        ranks_per_key = min(3, 63 // position_bits)
        for step in range(1, ranks_per_key):
            keys = (keys << position_bits) | rank.take(
                tied_suffixes + step * prefix_length, mode="clip"
            )
        # The keys are already nearly sorted, which the stable sort takes advantage of.
        permutation = np.argsort(keys, kind="stable")
        order[order_indices] = tied_suffixes = tied_suffixes[permutation]
        is_run_start = mark_run_starts(keys[permutation])
        prefix_length = prefix_length * ranks_per_key


def _sort_by_first_symbols(
    symbols: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by as many leading symbols as can be packed into an int64 with the position.

    Returns the sort order, a mask marking the start of each run of ties, and the prefix length used.
    """
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(8, (63 - position_bits) // symbol_bits)
    starts = np.flatnonzero(symbols != STOP)
    keys = np.zeros(len(starts), np.int64)
    in_string = np.ones(len(starts), bool)
    for offset in range(prefix_length):
        next_symbols = symbols.take(starts + offset, mode="clip")
        in_string &= next_symbols != STOP
        keys = (keys << symbol_bits) | (next_symbols * in_string)
    packed = np.sort((keys << position_bits) | starts)
    keys = packed >> position_bits
    is_terminated = keys & ((1 << symbol_bits) - 1) == STOP
    return (
        packed & ((1 << position_bits) - 1),
        mark_run_starts(keys) | is_terminated,
        prefix_length,
    )
