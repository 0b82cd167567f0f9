"""Tests for file formats, releases, incremental loads, scratch storage and SQL context tables."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from emberline.plans import ingest
from emberline.queries.batch import company_service_export
from emberline.sizing import BUCKET_BYTES
from emberline.sources.tables import DataFolder
from emberline.storage import scratch
from emberline.storage.formats import WRITABLE_FORMATS
from emberline.storage.releases import resolve_current_path, new_release, publish
from tests import rows
from tests.compare import assert_same_table
from tests.rows import values

# Synthetic strings that are easily corrupted in a write/read round trip.
EDGE_CASE_STRINGS = [
    "a\rb",
    "a\r\nb",
    "a\nb",
    "",
    " padded ",
    "\t",
    'a "b", c',
    '""',
    "back\\slash\\",
    "\0",
]
EDGE_CASE_STRINGS += ["NA", "null", "#1", "Ü😀", None]
COMPANIES = [
    rows.company(
        f"C{i:02d}", company_alias=alias, latitude=None if i % 2 else 0.1 + 0.2
    )
    for i, alias in enumerate(EDGE_CASE_STRINGS)
]


@pytest.mark.parametrize("file_format", WRITABLE_FORMATS)
def test_every_format_round_trips(spark, output, file_format):
    companies_df = rows.table(spark, "companies", COMPANIES)
    release = publish(spark, output, {"companies": companies_df}, file_format)
    assert_same_table(release.read("companies"), companies_df)
    assert_same_table(DataFolder(spark, output).companies, companies_df)


def test_release_replaces_previous_only_when_complete(spark, output):
    def make_companies_df(company_id: str):
        return rows.table(spark, "companies", [rows.company(company_id)])

    publish(spark, output, {"companies": make_companies_df("first")})
    with pytest.raises(KeyboardInterrupt), new_release(spark, output) as release:
        release.write("companies", make_companies_df("stopped"))
        raise KeyboardInterrupt
    assert values(DataFolder(spark, output).companies, "company_id") == ["first"]
    publish(spark, output, {"companies": make_companies_df("second")})
    assert values(DataFolder(spark, output).companies, "company_id") == ["second"]


def test_staged_tables_use_checkpoint_dir_and_are_deleted_when_job_ends(spark):
    with scratch.job_scratch(spark):
        staged_file = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists()
        assert staged_file.is_relative_to(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
    assert not staged_file.exists()


def test_exported_records_round_trip(spark, tmp_path, output):
    data_dir = rows.write_dataset(tmp_path, companies=COMPANIES)
    exported_rows = (
        company_service_export(spark, data_dir, output).orderBy("company_id").collect()
    )
    assert [list(json.loads(row.record).items()) for row in exported_rows] == [
        list(company.items()) for company in COMPANIES
    ]
    assert [row.null_fields for row in exported_rows] == [
        [*c.values()].count(None) for c in COMPANIES
    ]
    reloaded = ingest.read_companies(spark, DataFolder(spark, output).path("companies"))
    assert_same_table(reloaded.rows, DataFolder(spark, data_dir).companies)


def test_export_is_globally_sorted_across_part_files(
    spark, sample_dir, output, as_if_large
):
    company_service_export(spark, sample_dir, output)
    part_files = sorted(
        Path(resolve_current_path(spark, output)).glob("companies.jsonl/part-*")
    )
    records = [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]
    sort_keys = [(record["company_size"], record["company_id"]) for record in records]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
