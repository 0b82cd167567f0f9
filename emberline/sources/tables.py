"""Format-independent table readers that resolve columns by name."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from emberline import schemas
from emberline.functions.text import quoted_name
from emberline.operators.groups import LargeGroupOps
from emberline.operators.validation import (
    filter_rejected_rows,
    require_columns,
    filter_valid_rows,
)
from emberline.session import create_literal_df
from emberline.sources.csv_records import read_csv
from emberline.storage import files
from emberline.storage.formats import (
    READABLE_FORMATS,
    ValueFilters,
    infer_format,
    create_reader,
    read_table_manifest,
)
from emberline.storage.releases import resolve_current_path

# Strings that represent null in exports from other tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

# Temporary column for the raw text of CSV records with the wrong field count, until rejected.
_MALFORMED_COLUMN = "_emberline_misfit"
_DECLARED_SCHEMAS = schemas.TABLES | schemas.PUBLISHED_TABLES
_RELEASE_TABLES = (
    "enriched_respondents",
    "company_metrics",
    "respondents",
    "companies",
    "interventions",
    "monthly_operations",
)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if `path` does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast columns to their declared types, preserving column order and any extra columns.

    A missing column or a failed cast raises an error. NaN is converted to null because Spark
    propagates it through averages and treats it as greater than any threshold.
    """
    require_columns(df, schema.names, source)
    actual_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {
        field.name: _build_cast_expr(field)
        for field in schema
        if field.dataType == schemas.DOUBLE
        or field.dataType != actual_types[field.name]
    }
    return df.selectExpr(
        *(cast_exprs.get(name, quoted_name(name)) for name in df.columns)
    )


def _build_cast_expr(field: StructField) -> str:
    expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
    if field.dataType == schemas.DOUBLE:
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {field.name}"


def _load_table(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    filters: ValueFilters | None = None,
    position: str | None = None,
    misfit: str | None = None,
) -> DataFrame:
    """Load a table, adding the `position` column as a row number in file order if it is missing."""
    require_path(spark, path)
    if manifest := read_table_manifest(spark, path):
        df = replace(manifest, schema=_with_utc_timestamps(manifest.schema)).read(
            spark, filters
        )
    elif infer_format(path) == "csv":
        df = read_csv(spark, path, required_columns, position, misfit)
    else:
        df = create_reader(spark, path).load(path)
        if TimestampNTZType() in (field.dataType for field in df.schema):
            df = (
                create_reader(spark, path)
                .schema(_with_utc_timestamps(df.schema))
                .load(path)
            )
    require_columns(df, required_columns, path)
    return df if position in (None, *df.columns) else add_file_position(df, position)


def _with_utc_timestamps(schema: StructType) -> StructType:
    """Map TIMESTAMP_NTZ fields to UTC timestamps. A later cast would use the session time zone."""
    dtypes = {field.name: field.dataType for field in schema}
    ntz_columns = (
        name for name, dtype in dtypes.items() if dtype == TimestampNTZType()
    )
    return schemas.record(**dtypes | dict.fromkeys(ntz_columns, schemas.TIMESTAMP))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    filters: ValueFilters | None = None,
) -> DataFrame:
    """Read a table and enforce `schema`. Raise if the input does not exist.

    Only rows matching `filters` are returned, and partitions that cannot match are pruned.
    """
    df = enforce_schema(_load_table(spark, path, schema.names, filters), schema, path)
    for column, values in (filters or {}).items():
        df = df.filter(col(column).isin(list(values))) if values else df
    return df


def add_file_position(scan_df: DataFrame, name: str) -> DataFrame:
    """Add a row number to a file scan, ordered by file name and then position within the file."""
    order_columns = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_read_order": monotonically_increasing_id(),
    }
    return (
        LargeGroupOps()
        .number(scan_df.withColumns(order_columns), name, list(order_columns))
        .drop(*order_columns)
    )


def read_answers(
    spark: SparkSession, path: str, position: str = "source_row"
) -> tuple[DataFrame, DataFrame | None]:
    """Read an answers export and return its valid and rejected rows.

    If the `position` column is missing, it is added as a row number in file order. Rejected rows
    count towards this numbering.

    The rejected DataFrame is None unless numeric columns are stored as strings. It holds rows with
    an unparseable number, uncast and with a `rejection_reason`, as well as CSV records with the
    wrong field count, whose raw text is in `rejected_text`.
    """
    raw_df = _load_table(
        spark, path, schemas.ANSWERS.names, position=position, misfit=_MALFORMED_COLUMN
    )
    string_columns = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and name != _MALFORMED_COLUMN
    ]
    if infer_format(path) == "csv":
        raw_df = raw_df.withColumns(
            {name: _nullify_missing_tokens(name) for name in string_columns}
        )
    schema = schemas.record(schemas.record(**{position: schemas.LONG}), schemas.ANSWERS)
    error_exprs = [
        _numeric_parse_error(f)
        for f in schema
        if f.name in string_columns and f.dataType != schemas.STRING
    ]
    if not error_exprs:
        return enforce_schema(raw_df, schema, path), None
    if has_malformed_column := _MALFORMED_COLUMN in raw_df.columns:
        error_exprs.insert(0, when(isnotnull(_MALFORMED_COLUMN), "wrong_field_count"))
    rejection_reason = coalesce(*error_exprs)
    valid_df = filter_valid_rows(raw_df, rejection_reason)
    rejected_df = filter_rejected_rows(raw_df, rejection_reason)
    if has_malformed_column:
        rejected_df = rejected_df.withColumn("rejected_text", col(_MALFORMED_COLUMN))
    return enforce_schema(
        valid_df.drop(_MALFORMED_COLUMN), schema, path
    ), rejected_df.drop(_MALFORMED_COLUMN)


def _nullify_missing_tokens(name: str) -> Column:
    value = col(quoted_name(name))
    return when(~value.isin(*MISSING_TOKENS), value)


def _numeric_parse_error(field: StructField) -> Column:
    value = col(field.name)
    cast_failed = value.isNotNull() & value.try_cast(field.dataType).isNull()
    return when(cast_failed, f"not_a_number:{field.name}")


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = 4 * 2**30
) -> DataFrame:
    """Stream the Parquet files arriving at `path` in micro-batches of at most `batch_bytes`.

    Files that already exist at startup must contain the columns in `schema`.
    """
    require_path(spark, path)
    try:
        require_columns(spark.read.parquet(path), schema.names, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if files.is_file(spark, path):
        # The streaming file source only accepts a single file as a glob pattern.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return enforce_schema(reader.parquet(path), schema, path)


def _make_table_property(name: str) -> cached_property:
    return cached_property(lambda folder: folder.read(name))


class DataFolder:
    """A folder of tables named `<table>.<format>`, or a versioned output folder of such tables.

    `path_overrides` gives the paths of tables stored outside the folder or under another name. All
    other tables are read from the version that was `current` when this object was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._elsewhere = path_overrides or {}
        self.current = resolve_current_path(spark, self.folder)

    def find(self, name: str) -> str | None:
        """Return the path of a table, or None if it does not exist."""
        paths = [f"{self.current}/{name}.{suffix}" for suffix in READABLE_FORMATS]
        if name in self._elsewhere:
            paths = [self._elsewhere[name]]
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def path(self, name: str) -> str:
        """Return the path of a table, raising FileNotFoundError if it does not exist."""
        if table_path := self.find(name):
            return table_path
        raise FileNotFoundError(f"input not found: {self.folder} has no table {name}")

    def read(self, name: str) -> DataFrame:
        """Read a table, enforce its schema and select only the declared columns."""
        df = self.read_whole(name)
        declared_columns = _DECLARED_SCHEMAS[name].names
        return (
            df if df.columns == declared_columns else df.selectExpr(*declared_columns)
        )

    def read_whole(self, name: str) -> DataFrame:
        """Read a table and enforce its schema, keeping any extra columns."""
        return read_table(self.spark, self.path(name), _DECLARED_SCHEMAS[name])

    @property
    def is_release(self) -> bool:
        """Whether the folder contains the analysis tables and their four source tables."""
        return not self._elsewhere and all(map(self.find, _RELEASE_TABLES))

    def or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        if self.find(name):
            return self.read(name)
        return create_literal_df(self.spark, [], schemas.TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream that also picks up new files."""
        return read_stream(self.spark, self.path(name), schemas.TABLES[name])

    survey = _make_table_property("survey")
    survey_lines = _make_table_property("survey_lines")
    respondents = _make_table_property("respondents")
    response_feed = _make_table_property("response_feed")
    companies = _make_table_property("companies")
    company_feed = _make_table_property("company_feed")
    organisations = _make_table_property("organisations")
    interventions = _make_table_property("interventions")
    intervention_changes = _make_table_property("intervention_changes")
    monthly_operations = _make_table_property("monthly_operations")
    saved_views = _make_table_property("saved_views")
    company_metrics = _make_table_property("company_metrics")
