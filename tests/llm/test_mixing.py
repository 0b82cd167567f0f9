"""Test per-source target sizes and the properties of pivotal rounding."""

from collections import Counter
from dataclasses import replace
from functools import partial, reduce
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, shiftrightunsigned, xxhash64

from emberline.functions.draws import uniform
from emberline.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from emberline.llm.queries import MIX_CONFIG, source_mixing
from tests.compare import assert_same_table
from tests.llm.corpus import make_documents_df


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def assert_near_targets(plan_pdf):
    assert plan_pdf.copies.between(0, 2).all()
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        sampled_size = (source_pdf["size"] * source_pdf.copies).sum()
        assert (
            abs(sampled_size - source_pdf.target.max())
            <= source_pdf["size"].max() / 2 + 1e-6
        )


def test_redistributes_excess_budget_from_capped_sources(spark, either_plan):
    sizes = {"B": 10, "a": 100, "é": 400, None: 90}
    rows = [
        (i, "word " * 10, source) for source, n in sizes.items() for i in range(n // 10)
    ]
    plan_pdf = plan_mix(make_corpus_df(spark, rows), MIX_CONFIG).toPandas()
    # The budget is 900 words, but B, a and the null source are capped at twice their size.
    targets = plan_pdf.fillna("-").groupby("source").target.max().to_dict()
    assert targets == pytest.approx({"B": 20, "a": 200, "é": 500, "-": 180})
    assert_near_targets(plan_pdf)


def test_sampling_is_unbiased_by_size_and_deterministic(spark):
    rng = Random(1)
    docs_df = make_corpus_df(
        spark, [(i, "w " * rng.choice([1, 7, 60]), "hot") for i in range(18_000)]
    )
    config = MixConfig(named_weights({"hot": 1}), budget=1.3)
    plan_df = plan_mix(docs_df, config)
    plan_pdf = plan_df.toPandas()
    assert_near_targets(plan_pdf)
    assert list(plan_pdf.groupby("size").copies.mean()) == pytest.approx(
        [1.3] * 3, abs=0.02
    )
    assert_same_table(plan_mix(docs_df.repartition(5), config), plan_df)
    assert not plan_mix(docs_df, replace(config, seed=1)).exceptAll(plan_df).isEmpty()


def test_plan_matches_sequential_reference(spark):
    rng, weights = Random(2), {"a": 5, "b": 2, "c": 1}
    input_rows = [
        (i, "w " * rng.randint(1, 90), rng.choice("abbccc")) for i in range(900)
    ]
    docs_df = make_corpus_df(spark, input_rows)
    tree_path = shiftrightunsigned(
        xxhash64(lit(0), "doc_id", F.hash("text", "source")), 1
    )
    draws = array(*(uniform(0, f"trade-{level}", tree_path) for level in (0, 1)))
    rows = sorted(
        docs_df.select(
            tree_path, "doc_id", length("text") / 2, "source", draws
        ).collect()
    )
    sizes = {
        source: sum(row[2] for row in rows if row.source == source)
        for source in weights
    }

    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        share = (
            remaining_budget
            * weights[source]
            / sum(w for s, w in weights.items() if s not in targets)
        )
        targets[source] = min(share, 2 * sizes[source])
        remaining_budget -= targets[source]
    rates = {source: targets[source] / sizes[source] for source in weights}
    copies = {row.doc_id: int(rates[row.source]) for row in rows}

    def round_pair(level: int, pivot: tuple, other: tuple) -> tuple:
        total = pivot[1] + other[1]
        max_mass = min(total, pivot[0][2])
        min_mass = total - min(total, other[0][2])
        pivot_wins = other[0][4][level] * (max_mass - min_mass) < pivot[1] - min_mass
        winner, loser = (pivot[0], other[0]) if pivot_wins else (other[0], pivot[0])
        if total < winner[2]:
            return winner, total
        copies[winner.doc_id] += 1
        return loser, total - winner[2]

    for source in (source for source, rate in rates.items() if rate % 1):
        units = [
            (row, row[2] * (rates[source] % 1)) for row in rows if row.source == source
        ]
        nodes = groupby(units, lambda unit: unit[0][0] >> 56)
        residual_row, mass = reduce(
            partial(round_pair, 0),
            [reduce(partial(round_pair, 1), n) for _, n in nodes],
        )
        copies[residual_row.doc_id] += 2 * mass >= residual_row[2]

    plan_rows = plan_mix(docs_df, MIX_CONFIG).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.doc_id: row.copies for row in plan_rows} == copies


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a b", "kept")] * 2,
        (None, "c " * 200_000, "kept"),
        (2, None, "kept"),
    ]
    rows += [(3, "", "empty"), (4, "d", None), (1, "a b", "unwanted")]
    docs_df = make_corpus_df(spark, rows)
    mixed_df = mix_sources(
        docs_df, MixConfig(named_weights({"kept": 1, "empty": 1}), budget=3)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(2 * rows[:4])


def test_empty_input(spark):
    assert mix_sources(make_corpus_df(spark, []), MIX_CONFIG).collect() == []


def test_sample_data_meets_targets(spark, sample_dir):
    plan_pdf = source_mixing(spark, sample_dir).toPandas()
    assert_near_targets(plan_pdf)
    assert plan_pdf.groupby("source").target.max().sum() == pytest.approx(
        1.5 * plan_pdf["size"].sum()
    )
    assert (
        plan_pdf.source_size == plan_pdf.groupby("source")["size"].transform("sum")
    ).all()
