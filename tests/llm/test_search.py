"""Tests for ranking by equivalence class against brute-force scoring of all document-item pairs."""

import math
from collections import Counter
from random import Random

import pytest

from emberline.llm.queries import lexical_search
from emberline.llm.queries_sql import LEXICAL_SEARCH
from emberline.llm.search import RankingConfig, group_identical_bags, rank_documents
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    query_duckdb,
    table,
    words_of,
)


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string").selectExpr(
        "*", "'extra' AS item"
    )


def brute_force_ranking(rows, items, top_k=10) -> list[tuple]:
    bags = [
        (doc_id, Counter(words_of(text))) for doc_id, text in rows if words_of(text)
    ]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)

    def score(bag: Counter, terms: list[bytes]) -> int:
        length_norm = 25 + 75 * bag.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + 8 * length_norm))
            for term in terms
        )

    ranked = []
    for item_id, text in set(items):
        scored = [(doc_id, score(bag, words_of(text))) for doc_id, bag in bags]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:top_k], 1)
            if hit[1]
        ]
    return ranked


@pytest.mark.parametrize(
    "ranking",
    [RankingConfig(), RankingConfig(top=3, vocabulary_bytes=0, block_terms=60)],
    ids=["broadcast_vocabulary", "joined_vocabulary_and_item_blocks"],
)
def test_edge_cases_match_brute_force(spark, ranking):
    rng = Random(1)
    rows = [(i, random_text(rng, rng.randrange(40), 60)) for i in range(150)]
    # One class of exact duplicates, and one of texts that differ only in a term no item contains.
    rows += [(1000 - i, "Rare topic") for i in range(100)]
    rows += [(2000 - 3 * i, f"other topic unasked{i}") for i in range(30)]
    # Two classes with tied scores and interleaved IDs.
    rows += [(3000 + i, ["left", "right"][i % 2]) for i in range(24)]
    rows += [rows[3], (None, "élan"), (-5, "élan"), (400, "ÉLAN")]
    rows += [(401, None), (402, ""), (403, "?"), (404, random_text(rng, 200_000, 70))]
    items = [(i, random_text(rng, rng.randrange(1, 12), 70)) for i in range(20)]
    items += [
        items[0],
        (0, "topic"),
        (None, "RARE, rare topic"),
        (30, "other"),
        (31, "right left"),
    ]
    items += [(32, "élan"), (33, None), (34, ""), (35, "unknown")]

    ranked_df = rank_documents(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), ranking
    )
    assert_same_rows(ranked_df.collect(), brute_force_ranking(rows, items, ranking.top))


def test_grouping_keeps_lowest_ids_and_applies_limit_before_shuffle(spark):
    rows = [(i, 50, [1, 2], [1, 1]) for i in range(99, 0, -1)]
    rows += [(200, 51, [1, 2], [1, 1]), (201, 50, [1, 2], [1, 2]), (202, 50, [], [])]
    # Spark hashes arrays element by element, so these two distinct bags have a hash collision.
    rows += [(203, 50, [1, 2, 3], [4]), (204, 50, [1], [2, 3, 4])]
    bags_df = table(
        spark, rows, "doc long, factor long, terms array<int>, counts array<int>"
    )
    classes_df = group_identical_bags(bags_df.repartition(3), RankingConfig(top=2))
    members = sorted(row.members for row in classes_df.collect())
    assert members == [[1, 2], [200], [201], [203], [204]]
    assert "row_number(), 2, Partial" in get_physical_plan(classes_df)


def test_term_in_every_document_scores_zero(spark):
    docs_df = make_documents_df(spark, [(i, "the") for i in range(600)])
    assert rank_documents(docs_df, make_benchmark_df(spark, [(1, "the")])).isEmpty()


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input(spark, rows, items):
    assert rank_documents(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).isEmpty()


def test_sample_matches_duckdb(spark, sample_dir):
    ranked_df = lexical_search(spark, sample_dir)
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(ranked_df.collect(), query_duckdb(sample_dir, LEXICAL_SEARCH))
