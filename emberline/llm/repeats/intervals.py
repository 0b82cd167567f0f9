"""Find maximal repeats with the LCP interval tree of an enhanced suffix array (Abouelhoda et al., 2004).

Suffixes that share a right-maximal prefix form a longest common prefix (LCP) interval of the suffix
array. Intervals nest like suffix tree nodes, so a single stack-based pass traverses them bottom-up.
An interval is a maximal repeat if it is left-diverse: its suffixes don't all follow the same byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.llm.suffix_arrays import STOP, SuffixArray


class Repeat(NamedTuple):
    """A maximal repeat, whose occurrences are the `leaves` of an `IntervalTree`.

    `earliest` is the first occurrence in corpus order. `branches` holds the first occurrence of
    each right extension; all other leaves are also later occurrences of a longer repeat.
    """

    length: int
    leaves: range
    earliest: int
    branches: list[int]


class IntervalTree:
    """LCP interval tree for repeats of at least `min_bytes` in the distinct fragments of whole shards.

    Each fragment has its `bytes`, its `first` position in the corpus, and an `is_copied` flag set
    if it also occurs elsewhere. `fragment` and `offset` give the start of each leaf's suffix. A
    copied fragment gets one extra leaf, flagged in `is_copy`, that represents all its later copies.
    """

    def __init__(self, fragments: pa.StructArray, min_bytes: int):
        texts = fragments.field("bytes").to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        symbols = (
            np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 1
        )
        symbols[self.starts + sizes] = STOP
        suffix_array = SuffixArray(symbols)

        copy_sizes = np.zeros(len(symbols), np.int32)
        copy_sizes[self.starts] = sizes * fragments.field("is_copied").to_numpy(False)
        copy_ranks = np.flatnonzero(copy_sizes[suffix_array.order])
        copy_starts = suffix_array.order[copy_ranks]
        order = np.insert(suffix_array.order, copy_ranks + 1, copy_starts)
        lcp = np.insert(
            suffix_array.neighbour_prefixes(), copy_ranks + 1, copy_sizes[copy_starts]
        )
        is_copy = np.insert(
            np.zeros(len(suffix_array.order), bool), copy_ranks + 1, True
        )
        lcp[lcp < min_bytes] = 0

        # Prune subtrees that aren't left-diverse. Most aren't, as they lie inside a longer repeat.
        left_symbols = symbols[order - 1]
        left_changes = (lcp > 0) & (
            (left_symbols != np.roll(left_symbols, 1)) | (left_symbols == STOP)
        )
        subtree_ids = np.cumsum(lcp == 0)
        leaves = np.flatnonzero(np.bincount(subtree_ids, left_changes)[subtree_ids])

        self.position = order[leaves]
        self.is_copy = is_copy[leaves]
        self.fragment = np.searchsorted(self.starts, self.position, side="right") - 1
        self.offset = self.position - self.starts[self.fragment]
        self._shared = lcp[leaves]
        self._left_changes = np.cumsum(left_changes[leaves])
        first_positions = fragments.field("first").take(self.fragment)
        doc, variant, start = (
            column.to_numpy() for column in first_positions.flatten()
        )
        corpus_order = np.lexsort([self.is_copy, start + self.offset, variant, doc])
        self._arrival = np.empty(len(leaves), np.int64)
        self._arrival[corpus_order] = np.arange(len(leaves))

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Traverse the intervals bottom-up and yield the left-diverse ones."""
        corpus_rank = self._arrival.tolist()
        left_changes = self._left_changes.tolist()
        stack: list[tuple[int, int, list[int]]] = []
        for leaf, next_lcp in enumerate(np.roll(self._shared, -1).tolist()):
            low = earliest = leaf
            while stack and stack[-1][0] > next_lcp:
                length, low, branches = stack.pop()
                branches.append(earliest)
                earliest = min(branches, key=corpus_rank.__getitem__)
                if left_changes[leaf] > left_changes[low]:
                    yield Repeat(length, range(low, leaf + 1), earliest, branches)
            if stack and stack[-1][0] == next_lcp:
                stack[-1][2].append(earliest)
            elif next_lcp:
                stack.append((next_lcp, low, [earliest]))
