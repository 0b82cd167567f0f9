"""Tests for repeated-substring removal and repeat groups against brute-force references."""

from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from emberline.llm.queries import maximal_repeats, repeat_removal
from emberline.llm.repeats import pieces, shards
from emberline.llm.repeats.dedup import (
    SHARD_BYTES,
    remove_repeats,
    repeat_groups,
    repeat_series,
)
from emberline.llm.repeats.shards import partition_into_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, random_text, read_sample_rows


def brute_force_remove_repeats(rows, width) -> dict:
    """Map each (doc_id, text) pair to its removed byte ranges and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(window)
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        results[doc_id, text] = [(run[0], run[-1] + 1) for run in runs], remaining
    return results


def brute_force_repeat_groups(texts, width) -> set:
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                occurrences[text[start:end]].append((doc_id, start))

    def is_maximal_at(positions, shift) -> bool:
        neighbours = [
            texts[doc][pos + shift :][:1] if pos + shift >= 0 else ""
            for doc, pos in positions
        ]
        return "" in neighbours or len(set(neighbours)) > 1

    return {
        (len(substring), tuple(positions))
        for substring, positions in occurrences.items()
        if len(positions) > 1
        and is_maximal_at(positions, -1)
        and is_maximal_at(positions, len(substring))
    }


def find_repeat_groups(spark, texts, width, shard_bytes=SHARD_BYTES) -> set:
    groups = defaultdict(list)
    for row in repeat_groups(
        make_documents_df(spark, enumerate(texts)), width, shard_bytes
    ).collect():
        groups[row[:4]].append((row.doc_id, row.start))
    assert all(
        (*min(positions), len(positions)) == (*key[:2], key[3])
        for key, positions in groups.items()
    )
    return {(key[2], tuple(sorted(positions))) for key, positions in groups.items()}


@pytest.mark.parametrize(
    "width, shard_bytes", [(100, SHARD_BYTES), (20, 60), (3, SHARD_BYTES)]
)
def test_remove_repeats_matches_brute_force(spark, width, shard_bytes):
    rng = Random(width)
    parts = [
        random_text(rng, rng.randrange(1, 60)) + rng.choice("é😀\0 ") for _ in range(25)
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 6))) for _ in range(80)]
    edge_text = random_text(rng, 60)
    texts += [
        edge_text[:width],
        edge_text[:width],
        edge_text[1:width],
        edge_text[1 : width + 1],
        "x" * (width + 1),
    ]
    texts += [None, "", "ab" * 4000, texts[0], random_text(rng, 30_000) + parts[3] * 3]
    texts += [f"{i}{'So on. ' * rng.randrange(150)}{i}" for i in range(20)]
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    rows += [
        rows[5],
        rows[-20],
        (None, texts[7]),
        (900, edge_text[::-1]),
        (900, edge_text[::-1]),
    ]
    rng.shuffle(rows)

    expected = brute_force_remove_repeats(rows, width)
    result = remove_repeats(
        make_documents_df(spark, rows), width, shard_bytes
    ).collect()
    assert len(result) == len(rows) and result[0]["start"] == "extra"
    for row in result:
        assert ([*map(tuple, row.removed)], row.kept) == expected[row.doc_id, row.text]


def test_long_duplicate_is_split_across_shards(spark):
    text = random_text(Random(2), 250_000)
    docs_df = make_documents_df(spark, [(1, text), (2, f"<{text}>")])
    fragments_df = partition_into_shards(
        docs_df, 100, SHARD_BYTES, for_listing=False
    ).fragments
    assert (
        fragments_df.groupBy("shard")
        .sum("length")
        .filter("`sum(length)` > 200000")
        .isEmpty()
    )
    remaining_by_id = {
        row.doc_id: row.kept for row in remove_repeats(docs_df).collect()
    }
    assert remaining_by_id == {1: text.encode(), 2: b"<>"}


@pytest.mark.parametrize("shard_bytes, longest", [(SHARD_BYTES, 2**20), (30, 60)])
def test_groups_list_all_occurrences_of_maximal_repeats(
    spark, monkeypatch, shard_bytes, longest
):
    monkeypatch.setattr(shards, "_LONGEST_FRAGMENT", longest)
    rng = Random(3)
    source = random_text(rng, 30)
    texts = [
        source,
        f"({source[10:120]})",
        f"[{source[40:90]}]",
        source,
        f"<{source[10:70]}>",
    ]
    parts = [random_text(rng, rng.randrange(2, 8)) for _ in range(6)]
    texts += [
        "xyz" * 15,
        *parts,
        *("".join(rng.choices(parts, k=5)) for _ in range(15)),
    ]
    long_text = random_text(rng, 90)
    texts += [
        long_text,
        f"<{long_text}>",
        f"{long_text[:300]}!",
        f"?{long_text[100:]}",
        "ab" * 120 + source,
        "ba" * 50,
    ]
    assert find_repeat_groups(
        spark, texts, 24, shard_bytes
    ) == brute_force_repeat_groups(texts, 24)


def test_long_duplicate_and_its_excerpt_form_one_group_each(spark):
    text = random_text(Random(2), 250_000)
    rows = [
        (1, text),
        (1, text),
        (None, f"<{text}>"),
        (3, f"[{text[500_000:500_400]}]"),
        (4, None),
    ]
    excerpt_rows = {
        (1, 500_000, 400, 3, *position)
        for position in [(1, 500_000), (3, 1), (None, 500_001)]
    }
    duplicate_rows = {
        (1, 0, len(text), 2, *position) for position in [(1, 0), (None, 1)]
    }
    assert_same_rows(
        repeat_groups(make_documents_df(spark, rows)).collect(),
        excerpt_rows | duplicate_rows,
    )


def test_repeat_split_across_shards_is_merged(spark):
    passage = random_text(Random(4), 40)
    texts = [f"{delimiter}{passage}{delimiter}" for delimiter in "abcdefgh"]
    expected = {(len(passage), tuple((doc_id, 1) for doc_id in range(8)))}
    assert find_repeat_groups(spark, texts, 24, shard_bytes=400) == expected


def test_finds_repeats_spanning_adjacent_periodic_runs(spark, monkeypatch):
    monkeypatch.setattr(shards, "_LONGEST_FRAGMENT", 60)
    rng, words = Random(5), ["ab", "cde ", "f", "abc"]
    texts = [
        "".join(
            word * rng.randrange(1, 150 // len(word))
            for word in rng.choices(words, k=3)
        )
        for _ in range(40)
    ]
    texts += [texts[0], f"<{texts[1]}>", texts[2][7:], texts[3][:-5]]
    assert find_repeat_groups(
        spark, texts, 24, shard_bytes=30
    ) == brute_force_repeat_groups(texts, 24)


def test_staged_row_count_is_linear_in_periodic_run_length(spark, monkeypatch):
    staged_counts = []

    def stage_and_count(df, stage=pieces.stage):
        staged_counts.append((df := stage(df)).count())
        return df

    monkeypatch.setattr(pieces, "stage", stage_and_count)
    monkeypatch.setattr(shards, "_LONGEST_FRAGMENT", 500)
    texts = ["ab" * 700 + "cd" * 650, "ab" * 600 + "cd" * 750]
    series_df = repeat_series(make_documents_df(spark, enumerate(texts)))
    spanning_df = series_df.filter("length = 2500").select(
        "doc_id", "start", "n_occurrences"
    )
    assert_same_rows(spanning_df.collect(), [(0, 200, 2), (1, 0, 2)])
    assert 0 < max(staged_counts) < 2 * sum(map(len, texts))


def test_collects_boundaries_without_expanding_occurrences(spark):
    # The series for a run with this many periods represent five billion occurrences.
    num_periods = 100_000
    series_df = spark.range(50, num_periods).selectExpr(
        "1L AS doc", "0 AS variant", "7L AS start", "2 * id AS length", "2L AS period"
    )
    series_df = series_df.selectExpr(
        "*",
        f"{num_periods} + 1 - length DIV 2 AS count",
        "true AS opens",
        "true AS closes",
    )
    (boundaries,) = pieces._collect_boundaries(series_df).collect()
    assert boundaries.starts == [*range(7, 2 * num_periods - 92, 2)]
    assert boundaries.ends == [*range(107, 2 * num_periods + 8, 2)]


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    assert repeat_groups(make_documents_df(spark, [(1, None)])).collect() == []


def test_sample_matches_brute_force(spark, tiny_dir):
    rows = read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            size := len(text.encode()),
            size - len(remaining),
            len(runs),
            sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (runs, remaining) in brute_force_remove_repeats(
            rows, 100
        ).items()
    }
    assert set(map(tuple, repeat_removal(spark, tiny_dir).collect())) == expected


def test_sample_groups_cover_exactly_the_removed_bytes(spark, tiny_dir):
    texts = dict(read_sample_rows(tiny_dir, "documents", "doc_id", "text"))
    duplicate_offsets = defaultdict(set)
    groups = maximal_repeats(spark, tiny_dir).collect()
    for first_id, first_start, length, _, doc_id, series_start, period, count in groups:
        first_occurrence = texts[first_id].encode()[first_start : first_start + length]
        for start in (series_start + period * step for step in range(count)):
            assert texts[doc_id].encode()[start : start + length] == first_occurrence
            if (doc_id, start) != (first_id, first_start):
                duplicate_offsets[doc_id].update(range(start, start + length))
    for (doc_id, _), (runs, _) in brute_force_remove_repeats(
        texts.items(), 100
    ).items():
        assert duplicate_offsets[doc_id] == {
            offset for run in runs for offset in range(*run)
        }
