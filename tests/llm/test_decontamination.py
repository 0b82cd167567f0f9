"""Test suffix array decontamination against a brute-force comparison of word sequences."""

from hashlib import sha256
from random import Random

import pytest

from emberline.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    longest_matches,
    measure_contamination,
)
from emberline.llm.queries import benchmark_decontamination
from emberline.llm.queries_sql import BENCHMARK_DECONTAMINATION
from emberline.storage.scratch import stage
from tests.compare import assert_same_rows, create_duckdb_connection
from tests.llm.corpus import make_documents_df, random_text, table, words_of
from tests.llm.test_suffix_arrays import shared


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def brute_force_hits(text, items, window_words) -> tuple[set, set]:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_of(item)) for item_id, item in items if words_of(item)
    ):
        size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(None if item_id is None else str(item_id))
    return hit_positions, matched_ids


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_hits_match_brute_force(spark, block_bytes):
    rng = Random(5)
    items = [(i, random_text(rng, rng.randrange(3, 40), 5)) for i in range(20)]
    items += [
        items[0],
        (30, None),
        (31, "?!"),
        (32, "Élan"),
        (None, "no id"),
        (33, "a " * 30),
    ]
    rows = [(i, random_text(rng, rng.randrange(80), 6)) for i in range(100)]
    rows += [
        rows[1],
        (None, "NO-ID"),
        (200, None),
        (201, ""),
        (202, "élan"),
        (203, "ÉLAN, Élan"),
    ]
    rows += [(204, "a " * 3000), (205, random_text(rng, 20_000) + " " + items[2][1])]

    config = ContaminationConfig(window_words=5, benchmark_block_bytes=block_bytes)
    result = measure_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        hit_positions, matched_ids = brute_force_hits(row.text, items, 5)
        assert (row.n_words, row.n_hit) == (len(words_of(row.text)), len(hit_positions))
        assert [i for span in row.hit_spans for i in range(*span)] == sorted(
            hit_positions
        )
        assert {match.item_id for match in row.matches} == matched_ids
        assert len(row.matches) == len(matched_ids)


def test_drops_documents_at_five_percent_overlap_and_reports_match_offsets(spark):
    rng = Random(6)
    item_words = random_text(rng, 30).split()
    rows = [
        (1, f"{'x ' * 285}{' '.join(item_words[4:19])}"),
        (2, f"{'x ' * 286}{' '.join(item_words[4:19])}"),
        (3, " ".join(item_words[:12])),
        (4, " ".join(item_words[12:24])),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(9, " ".join(item_words))])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3, 4]
    assert measure_contamination(docs_df, benchmark_df).first().matches == [
        ("9", 4, 285, 15)
    ]


def test_query_matches_brute_force(spark, tmp_path):
    rng = Random(8)
    items = [
        (i, random_text(rng, rng.choice([3, 12, 13, 14, 40]), 50)) for i in range(25)
    ]
    excerpts = [" ".join(text.split()[rng.randrange(2) :][:20]) for _, text in items]
    rows = [
        (
            i,
            " ".join(
                [random_text(rng, rng.randrange(600), 50), *rng.sample(excerpts, i % 4)]
            ),
        )
        for i in range(80)
    ]
    make_documents_df(spark, [*rows, (99, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = []
    for doc_id, text in [*rows, (99, None)]:
        (hit_positions, matched_ids), n_words = brute_force_hits(text, items, 13), len(
            words_of(text)
        )
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    result_df = benchmark_decontamination(spark, str(tmp_path)).drop("longest_match")
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("blocks, passes", [(1, 1), (2, 3), (20, 3)])
def test_corpus_scan_count_is_bounded_as_benchmark_blocks_increase(
    spark, blocks, passes
):
    rng = Random(9)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(i, random_text(rng, 20)) for i in range(60)]
    docs_df = stage(
        make_documents_df(
            spark, [*items[::2], *((100 + i, random_text(rng, 50)) for i in range(30))]
        )
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    block_bytes = sum(len(text) for _, text in items) // blocks + 1
    instrumented_df = docs_df.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    clean_df = drop_contaminated(
        instrumented_df,
        make_benchmark_df(spark, items),
        ContaminationConfig(13, 20, block_bytes),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(100, 130))
    assert rows_read.value == 60 * passes


def test_longest_matches(spark):
    rng = Random(7)
    rows = [(i, random_text(rng, 30, 4)) for i in reversed(range(20))] + [(50, None)]
    items = [(i, random_text(rng, 12, 5)) for i in range(6)]
    expected = []
    for item_id, item in items:
        for offset in range(12):
            neg_length, doc_id, start = min(
                (
                    -shared(words_of(item)[offset:], words_of(text)[start:]),
                    doc_id,
                    start,
                )
                for doc_id, text in rows
                for start in range(30)
            )
            expected += [(str(item_id), offset, -neg_length, doc_id, start)] * (
                neg_length < 0
            )
    matches_df = longest_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(matches_df.collect(), expected)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_sample_data_matches_duckdb(spark, sample_dir):
    connection = create_duckdb_connection(sample_dir)
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    result = benchmark_decontamination(spark, sample_dir).collect()
    assert any(row.contaminated for row in result)
    assert_same_rows(result, connection.sql(BENCHMARK_DECONTAMINATION).fetchall())
