"""Physical table layouts for partition pruning and data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64


@dataclass(frozen=True)
class PartitionSpec:
    """One level of directory partitioning on a string column.

    Each of the expected `values` gets its own partition, and all other values are hashed into
    `buckets` additional ones. Unexpected, empty or very long strings therefore cannot inflate the
    partition count or produce invalid folder names. The source column is stored unchanged.
    """

    column: str
    values: Sequence[str] = ()
    buckets: int = 1

    @property
    def name(self) -> str:
        """The name of the derived partition column."""
        return f"{self.column}_part"

    def folder_of(self, value: Column) -> Column:
        """Return the partition value for `value`: itself if expected, otherwise its hash bucket."""
        bucket = concat(lit("hash-"), pmod(xxhash64(value), self.buckets))
        return when(value.isin(list(self.values)), value).otherwise(bucket)

    def may_hold(self, values: Sequence[str | None]) -> Column:
        """Build a pruning predicate that selects the partitions that may contain `values`."""
        return col(self.name).isin(
            [self.folder_of(lit(v).cast("string")) for v in values]
        )


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, sort order within files, and Bloom filter columns.

    Sorting and Bloom filters let Parquet skip row groups and pages within the files it scans.
    """

    partitions: Sequence[PartitionSpec] = ()
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
