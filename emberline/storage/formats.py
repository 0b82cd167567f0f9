"""Table readers and writers configured for lossless round trips.

The format is inferred from the file or folder suffix: `.parquet`, `.csv`, `.jsonl` (one object per
line) or the read-only `.json` (one array of objects per file).

Each table written by this module has a manifest in its folder that records its schema, row count
and partitioning. External CSV files are read by `sources.csv_records`.
"""

import json
import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, struct, to_json
from pyspark.sql.types import StructType

from emberline import schemas
from emberline.functions.text import quoted_name
from emberline.session import observe_aggregate
from emberline.sizing import FOLDERS_PER_TASK, is_small, sortable_splits
from emberline.storage import files
from emberline.storage.layouts import TableLayout, PartitionSpec

# Maps column names to the values to keep. None or an empty list means no filter.
ValueFilters = Mapping[str, Sequence[str] | None]

_MANIFEST = "_MANIFEST"
_CSV_DIALECT = {"header": "true", "escape": '"'}
_KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}

_WRITERS = {
    "parquet": ("parquet", {}),
    "csv": (
        "csv",
        {
            **_CSV_DIALECT,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    ),
    "jsonl": ("json", _KEEP_NULL_FIELDS),
}

# An empty CSV field is always null. Spark also reads `nullValue` as null, which by default matches
# the quoted empty string. Setting it to a Unicode noncharacter preserves empty strings.
CSV_PARSE_OPTIONS = {"escape": '"', "nullValue": chr(0xFFFF), "mode": "FAILFAST"}

_READERS = {
    "parquet": ("parquet", {}),
    # multiLine makes files unsplittable, which is fine as each part file was written by one task.
    "csv": (
        "csv",
        {
            **_CSV_DIALECT,
            **CSV_PARSE_OPTIONS,
            "enforceSchema": "false",
            "multiLine": "true",
        },
    ),
    "jsonl": ("json", {"mode": "FAILFAST"}),
    "json": ("json", {"mode": "FAILFAST", "multiLine": "true"}),
}

READABLE_FORMATS = tuple(_READERS)
WRITABLE_FORMATS = tuple(_WRITERS)


def infer_format(path: str, allowed_formats: tuple[str, ...] = READABLE_FORMATS) -> str:
    """Infer the file format from the suffix of `path`."""
    suffix = path.rstrip("/").rpartition(".")[2]
    if suffix not in allowed_formats:
        raise ValueError(
            f"{path} must end in one of: {', '.join('.' + name for name in allowed_formats)}"
        )
    return suffix


@dataclass(frozen=True)
class TableManifest:
    """Metadata for a stored table: its path, schema, row count and partitioning."""

    path: str
    schema: StructType
    rows: int
    partitions: Sequence[PartitionSpec] = ()

    def read(
        self, spark: SparkSession, filters: ValueFilters | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions that cannot match `filters`."""
        partition_fields = {
            partition.name: schemas.STRING for partition in self.partitions
        }
        reader = create_reader(spark, self.path).schema(
            schemas.record(self.schema, **partition_fields)
        )
        df = reader.load(self.path)
        for partition in self.partitions:
            if values := (filters or {}).get(partition.column):
                df = df.filter(partition.may_hold(values))
        return df.drop(*partition_fields)


def read_table_manifest(spark: SparkSession, path: str) -> TableManifest | None:
    """Read a table's manifest, or return None if the table was not written by `write_table`."""
    if not files.exists(spark, f"{path}/{_MANIFEST}"):
        return None
    payload = json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    partitions = [PartitionSpec(**spec) for spec in payload["partitions"]]
    return TableManifest(
        path, StructType.fromJson(payload["schema"]), payload["rows"], partitions
    )


def write_table(
    table: DataFrame, path: str, layout: TableLayout = TableLayout()
) -> TableManifest:
    """Write `table` to a new folder of part files, counting its rows during the write."""
    spark_format, options = _WRITERS[infer_format(path, WRITABLE_FORMATS)]
    options = options | {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in layout.bloom_filters
    }
    output_df = _serialise_nested_columns(table) if spark_format == "csv" else table
    existing_columns = {name.lower() for name in table.columns}
    partitions = [
        partition
        for partition in layout.partitions
        if partition.name not in existing_columns
    ]
    partition_columns = {
        spec.name: spec.folder_of(col(spec.column)) for spec in partitions
    }

    partitioned_df = (
        output_df.withColumns(partition_columns) if partition_columns else output_df
    )
    partition_count = math.prod(len(spec.values) + spec.buckets for spec in partitions)
    if partition_count > FOLDERS_PER_TASK and not is_small(table):
        # Rebalance to avoid one small file per task and partition. Spark splits skewed partitions.
        partitioned_df = partitioned_df.hint("rebalance", *partition_columns)
    observed_df, get_row_count = observe_aggregate(partitioned_df, count("*"))
    if sort_columns := [*partition_columns, *layout.sort_by]:
        observed_df = observed_df.sortWithinPartitions(*sort_columns)
    with sortable_splits(table.sparkSession) if partition_columns else nullcontext():
        observed_df.write.save(
            path, spark_format, partitionBy=list(partition_columns) or None, **options
        )
    if partition_columns and not get_row_count():
        # Write an empty file so that other readers can still infer the schema.
        output_df.limit(0).write.save(path, spark_format, "append", **options)
        partitions = []

    manifest = TableManifest(path, output_df.schema, get_row_count(), partitions)
    payload = {
        "schema": manifest.schema.jsonValue(),
        "rows": manifest.rows,
        "partitions": list(map(asdict, partitions)),
    }
    files.write_text(table.sparkSession, f"{path}/{_MANIFEST}", json.dumps(payload))
    return manifest


def _serialise_nested_columns(table: DataFrame) -> DataFrame:
    """Serialise array, map and struct columns to JSON strings, since CSV cannot store them."""
    nested_columns = [name for name, dtype in table.dtypes if dtype.endswith(">")]
    json_columns = {
        name: to_json(quoted_name(name), _KEEP_NULL_FIELDS) for name in nested_columns
    }
    return table.withColumns(json_columns) if nested_columns else table


def create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a DataFrameReader configured for the format of `path`."""
    spark_format, options = _READERS[infer_format(path)]
    return spark.read.format(spark_format).options(**options)


def row_to_json() -> Column:
    """Serialise the whole row as a JSON object, keeping null fields."""
    return to_json(struct("*"), _KEEP_NULL_FIELDS)
