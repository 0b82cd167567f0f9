"""Tests for pruned reads of a release in reports and lookups."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.operators.views import FilterSelection
from emberline.plans.linked import LinkedTables
from emberline.queries.catalogue import company_detail_lookup
from emberline.sources.tables import DataFolder
from emberline.storage.formats import WRITABLE_FORMATS, write_table
from emberline.storage.layouts import TableLayout, PartitionSpec
from tests import rows
from tests.compare import assert_same_table
from tests.rows import make_df, values

FILTERED_SELECTION = FilterSelection(
    company_sizes=["Large", "MNC"],
    work_modes=["Remote"],
    countries=["Valdoria"],
    burnout_levels=["Low", "Moderate"],
    intervention_statuses=["Active", "Completed"],
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir) -> LinkedTables:
    return LinkedTables.of(DataFolder(spark, sample_dir))


def get_scan_metrics(df) -> dict[str, int]:
    """Execute `df` and return the file and row counts from its single scan node."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return {name: metrics.apply(name).value() for name in ("numFiles", "numOutputRows")}


@pytest.mark.parametrize("file_format", WRITABLE_FORMATS)
def test_unexpected_partition_values_round_trip_and_can_be_filtered(
    spark, tmp_path, file_format
):
    modes = [
        "Remote",
        "remote",
        "",
        " ",
        "a/b=c",
        "x" * 999,
        None,
        *map(str, range(50)),
    ]
    df = make_df(
        spark, "mode STRING, n INT", [(mode, i) for i, mode in enumerate(modes)]
    )
    layout = TableLayout([PartitionSpec("mode", ["Remote"], buckets=3)])
    stored_table = write_table(df, f"{tmp_path}/modes.{file_format}", layout)
    assert_same_table(stored_table.read(spark), df)
    assert (
        stored_table.rows == len(modes)
        and len([*Path(stored_table.path).glob("*=*")]) == 4
    )
    selected_modes = values(stored_table.read(spark, {"mode": ["", "a/b=c"]}), "mode")
    assert {"", "a/b=c"} <= set(selected_modes) and "Remote" not in selected_modes

    empty_table = write_table(df.limit(0), f"{tmp_path}/none.{file_format}", layout)
    assert (
        empty_table.rows == 0
        and empty_table.read(spark, {"mode": ["Remote"]}).isEmpty()
    )
