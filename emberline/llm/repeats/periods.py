"""Detect periodic text, where occurrences repeat at a short, fixed distance, as in "ha ha ha ha".

A run of n periods contains n maximal repeats, each occurring up to n times. Encoding them as
(start, period, count) series takes O(n) rows instead of O(n^2).
"""

from typing import NamedTuple

import numpy as np


class Periods(NamedTuple):
    """The `period` of the window at each start offset (0 if none) and two match lengths.

    `behind` and `ahead` are the common prefix lengths with the text one period earlier and later.
    """

    period: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(cls, text: bytes, starts: np.ndarray, min_bytes: int) -> "Periods":
        """Detect periods of up to half of `min_bytes`, so all copies of a window get the same one."""
        prefix_len = min_bytes - min_bytes // 2
        next_matches = [
            text.find(text[pos : pos + prefix_len], pos + 1, pos + min_bytes)
            for pos in starts.tolist()
        ]
        period = np.maximum(np.array(next_matches, np.int64) - starts, 0)
        data = np.frombuffer(text, np.uint8)
        match_lengths = np.zeros((2, len(starts)), np.int64)
        for shift in np.unique(period[period > 0]):
            mismatches = np.flatnonzero(np.append(data[shift:] != data[:-shift], True))
            offsets = starts[period == shift] - [[shift], [0]]
            lengths = mismatches[np.searchsorted(mismatches, offsets)] - offsets
            match_lengths[:, period == shift] = lengths * (offsets >= 0)
        return cls(period, *match_lengths)

    def counts(self, indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the size of the series each substring starts, or 0 if it continues an earlier one."""
        n_following = (self.ahead[indices] - lengths) // np.maximum(
            self.period[indices], 1
        ) + 1
        return (self.behind[indices] < lengths) * (1 + np.maximum(n_following, 0))
