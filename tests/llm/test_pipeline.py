"""Test the pipeline end to end on a corpus with known bad records. The toxic text is synthetic."""

from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from emberline.storage.scratch import job_scratch, new_scratch_path
from tests.llm.corpus import make_documents_df, random_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows, items):
        docs_df = make_documents_df(spark, rows, ", source string")
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = table(spark, items, "item_id long, text string")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
        result_df = corpus_pipeline.run(spark, str(tmp_path))
        assert result_df.columns == docs_df.columns
        return result_df.collect()

    return run_pipeline


def test_scratch_space_holds_only_current_stage_input(spark, run, monkeypatch):
    def count_tables(spark, docs_df, sf_dir):
        table_counts.append(len([*scratch_dir.rglob("_SUCCESS")]))
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, count_tables) for name in "abcde"]
    )
    with job_scratch(spark):
        table_counts = []
        scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
        assert len(run([(1, "text", "a")], [])) == 1
    assert table_counts == [0, 1, 1, 1, 1]


def test_pipeline_applies_every_stage(run):
    rng = Random(1)
    item = random_text(rng, 40)
    clean_rows = [(i, random_text(rng, 500), "ab"[i % 2]) for i in range(40)]
    bad_rows = [
        (100, random_text(rng, 50_000) + ". You stupid idiot!", "a"),
        (101, clean_rows[0][1].upper(), "b"),
        (102, f"{random_text(rng, 100)} {item}", None),
        (None, clean_rows[1][1], "a"),
        (104, "", "a"),
        clean_rows[2],
    ]
    result = run([*clean_rows, *bad_rows, (103, None, "a")], [(1, item)])

    # Source a's weighted share exceeds its cap, so it is upsampled 2x and b fills the remainder.
    expected = {doc_id: 2 - doc_id % 2 for doc_id in range(40)} | {103: 2}
    assert Counter(row.doc_id for row in result) == expected
    assert len({(row.shard, row.slot) for row in result}) == len(result)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [1, 1, 2, 3, 4, 5, None]),
        ("near_duplicates", [1, 3, 5, 6]),
        ("decontamination", [1, 1, 2, 3, 4, 6, None]),
        ("mixing", [1, 1, 2, 3, 4, None] * 2 + [5, 5, 6]),
        ("sharding", [1, 1, 2, 3, 4, 5, 6, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rng = Random(2)
    text = random_text(rng, 50)
    item = random_text(rng, 20)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text, "a"),
        (None, text, "a"),
        (3, None, "a"),
    ]
    rows += [
        (4, "", "a"),
        (5, item, "b"),
        (6, random_text(rng, 100_000) + ". You stupid idiot!", None),
    ]
    docs_df = make_documents_df(spark, rows, ", source string")
    input_tables = {
        "documents": docs_df,
        "benchmark": table(
            spark, [(1, item), (None, None)], "item_id long, text string"
        ),
        "labels": table(
            spark, [(1, 0), (1, 0), (3, None), (None, 1), (6, 1)], LABELS_SCHEMA
        ),
    }
    for table_name, df in input_tables.items():
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")

    run_stage = dict(corpus_pipeline.STAGES)[name]
    result_df = run_stage(spark, docs_df, str(tmp_path))
    result_rows = result_df.collect()
    assert result_df.columns == docs_df.columns and Counter(
        row.doc_id for row in result_rows
    ) == Counter(kept)
    assert all(
        row[:3] in rows and row["a.b"] == row.copies == "extra" for row in result_rows
    )


def test_empty_input(run):
    assert run([], []) == []
