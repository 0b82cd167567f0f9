"""Array column expressions that scale to long arrays.

Spark copies an array on every append, so a fold that builds its result incrementally takes
quadratic time. These expressions use doubling instead, which needs only O(log n) passes.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    concat,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` or its nested lambdas reference it.

    This also helps for a plain binary column, which Spark copies out of the row on every access.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def running_max(values: Column) -> Column:
    """Return the inclusive cumulative maximum at each index of the array."""

    def scan_step(maxima: Column, stride: Column) -> Column:
        return transform(
            maxima, lambda value, i: greatest(value, get(maxima, i - stride))
        )

    return let(
        values, lambda arr: aggregate(_powers_of_two_below_size(arr), arr, scan_step)
    )


def follow(successors: Column) -> Column:
    """Return the indices visited by following `successors` from index 0, using pointer jumping.

    Indices are 0-based, and each element must point to a later index. A successor equal to the
    array size ends the path.
    """

    def double_path(state: Column, _: Column) -> Column:
        def advance(indices: Column) -> Column:
            return transform(indices, lambda index: get(state["jumps"], index))

        path = concat(state["path"], advance(state["path"]))
        return struct(path.alias("path"), advance(state["jumps"]).alias("jumps"))

    def traverse(successors: Column) -> Column:
        end = size(successors)
        initial = struct(
            lit([0]).alias("path"), array_append(successors, end).alias("jumps")
        )
        path = aggregate(_powers_of_two_below_size(successors), initial, double_path)[
            "path"
        ]
        return F.filter(path, lambda index: index < end)

    return let(successors, traverse)


def joined_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent [`start`, `end`) spans and return them in ascending order."""

    def build_spans(starts: Column, max_ends: Column) -> Column:
        lows = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        highs = F.filter(
            max_ends, lambda end, i: ~(get(starts, i + 1) <= end).eqNullSafe(True)
        )
        return zip_with(
            lows, highs, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = running_max(sorted_spans["end"])
        return let(
            sorted_spans["start"],
            lambda starts: let(max_ends, lambda ends: build_spans(starts, ends)),
        )

    return let(sort_array(spans), merge_sorted)


def _powers_of_two_below_size(array: Column) -> Column:
    """Return the powers of two that are less than the array size."""
    return F.filter(
        lit([1 << bit for bit in range(31)]), lambda power: power < size(array)
    )
