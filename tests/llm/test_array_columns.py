"""Test the array expressions against pure Python reference implementations."""

from itertools import accumulate
from random import Random

from pyspark.sql.functions import col

from emberline.llm.array_columns import follow, joined_spans, running_max
from tests.llm.corpus import table

ARRAY_SIZES = [*range(20), 31, 32, 33, 500]


def apply_to_arrays(spark, arrays: list, element_type: str, column_fn) -> list:
    df = table(spark, enumerate(arrays), f"at long, values array<{element_type}>")
    results = df.select("at", column_fn(col("values")).alias("result")).toArrow()
    return results.sort_by("at")["result"].to_pylist()


def test_running_max(spark):
    rng = Random(1)
    arrays = [[rng.randrange(-50, 50) for _ in range(size)] for size in ARRAY_SIZES]
    arrays += [[*range(size, 0, -1)] for size in ARRAY_SIZES]
    expected = [[*accumulate(values, max)] for values in arrays]
    assert apply_to_arrays(spark, [*arrays, None], "int", running_max) == [
        *expected,
        None,
    ]


def test_follow_traverses_successor_indices(spark):
    def traverse(successors: list[int]):
        index = 0
        while index < len(successors):
            yield index
            index = successors[index]

    rng = Random(2)
    arrays = [
        [min(i + rng.randint(1, max_step), size) for i in range(size)]
        for size in ARRAY_SIZES
        for max_step in (1, 4)
    ]
    assert apply_to_arrays(spark, arrays, "int", follow) == [
        [*traverse(array)] for array in arrays
    ]


def test_joined_spans_merges_overlapping_and_adjacent_spans(spark):
    def merge_spans(spans: list[dict]) -> list[dict]:
        covered = {pos for span in spans for pos in range(span["start"], span["end"])}
        starts = sorted(pos for pos in covered if pos - 1 not in covered)
        ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
        return [
            {"start": start, "end": end}
            for start, end in zip(starts, ends, strict=True)
        ]

    rng = Random(3)
    arrays = [
        [
            {"start": pos, "end": pos + rng.randint(1, 6)}
            for pos in rng.choices(range(4 * n), k=n)
        ]
        for n in [*ARRAY_SIZES, 100_000]
    ]
    actual = apply_to_arrays(
        spark, arrays, "struct<start: long, end: long>", joined_spans
    )
    assert actual == [*map(merge_spans, arrays)]
