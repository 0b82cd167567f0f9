"""Parse typed survey answers from raw CSV exports whose headers vary between files.

Spark's CSV reader applies one column order to all files and can't report which line is malformed.
These functions use a DataFrame of lines (`file_id`, `line_no`, `line_text`) instead. Each line is
joined to its file's header, so one large file is parsed with the same parallelism as many small ones.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from emberline import schemas
from emberline.functions.text import join_sorted_distinct
from emberline.operators.joins import lookup
from emberline.sizing import ensure_parallelism
from emberline.sources.tables import MISSING_TOKENS, add_file_position, require_path
from emberline.storage.scratch import stage

LINE_KEY = ["file_id", "line_no"]

# Possessive quantifiers prevent regex backtracking on long quoted comments.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Spark's cast also accepts `inf`, `1d` and hexadecimals, so the characters are validated too.
_NON_NUMERIC_CHAR_PATTERN = "[^-+0-9.eE ]"

_STRING_COLUMNS = [
    field.name for field in schemas.ANSWERS if field.dataType == schemas.STRING
]
_NUMERIC_FIELDS = [
    field for field in schemas.ANSWERS if field.dataType != schemas.STRING
]
_NUMERIC_COLUMNS = [field.name for field in _NUMERIC_FIELDS]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or directory, using each file's path as its `file_id`."""
    require_path(spark, path)
    raw_df = spark.read.text(path).withColumn("file_id", col("_metadata.file_path"))
    numbered_df = add_file_position(raw_df, "position")
    offsets_df = numbered_df.groupBy("file_id").agg(F.min("position").alias("start"))
    return lookup(numbered_df, stage(offsets_df), "file_id").selectExpr(
        "file_id", "position - start + 1 AS line_no", "value AS line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, unquote),
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header `names`, missing and extra columns, and `accepted` flag."""
    has_text = col("line_text") != ""
    headers_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("header_line"),
        min_by("line_text", "line_no").alias("header"),
        (count_if(has_text) - min_by(has_text.cast("int"), "line_no")).alias(
            "data_lines"
        ),
    )
    required = lit(schemas.ANSWERS.names)
    names = coalesce(split_fields(col("header")), array())
    missing = array_except(required, "names")
    extra = array_remove(array_except("names", required), "")
    return headers_df.withColumn("names", names).withColumns(
        {
            "extra_names": extra,
            "missing_columns": join_sorted_distinct(missing),
            "extra_columns": join_sorted_distinct(extra),
            "accepted": size(missing) == 0,
        }
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse every non-empty line after a file's header, in a single pass.

    Accepted lines have typed answers, `extra_fields` and a null `rejection_reason`. Rejected lines
    have a reason and retain their `line_text`. Materialize the result before filtering on the
    reason, or Spark will repeat the parsing for each condition the reason depends on.
    """
    typed_exprs = {name: f"texts[{i}]" for i, name in enumerate(_STRING_COLUMNS)} | {
        field.name: f"try_cast(numbers[{i}] AS {field.dataType.simpleString()})"
        for i, field in enumerate(_NUMERIC_FIELDS)
    }
    return (
        lookup(
            ensure_parallelism(lines_df).filter("line_text != ''"),
            _build_file_layouts(headers_df),
            "file_id",
        )
        .filter("line_no > header_line")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("texts", _values_at("text_at"))
        .withColumn("numbers", transform(_values_at("number_at"), _parse_number))
        .withColumn("extras", _fields_at("extra_at"))
        .withColumn("rejection_reason", _rejection_reason())
        .selectExpr(
            *LINE_KEY,
            *(f"{typed_exprs[name]} AS {name}" for name in schemas.ANSWERS.names),
            "map_from_arrays(extra_names, extras) AS extra_fields",
            "rejection_reason",
            "if(rejection_reason IS NULL, NULL, line_text) AS line_text",
        )
    )


def _build_file_layouts(headers_df: DataFrame) -> DataFrame:
    """Return each file's field count and the positions of its string, numeric and extra columns."""
    return headers_df.select(
        "file_id",
        "header_line",
        "accepted",
        "extra_names",
        size("names").alias("width"),
        _positions_of(lit(_STRING_COLUMNS)).alias("text_at"),
        _positions_of(lit(_NUMERIC_COLUMNS)).alias("number_at"),
        _positions_of(col("extra_names")).alias("extra_at"),
    )


def _positions_of(names: Column) -> Column:
    return transform(
        names, lambda name: (array_position("names", name) - 1).cast("int")
    )


def _fields_at(positions: str) -> Column:
    return transform(positions, lambda i: get("fields", i))


def _values_at(positions: str) -> Column:
    """Return the fields at the given positions, replacing missing-value tokens with null."""
    fields = _fields_at(positions)
    return transform(fields, lambda text: when(~text.isin(*MISSING_TOKENS), text))


def _parse_number(text: Column, position: Column) -> Column:
    """Parse a numeric answer, returning infinity as a sentinel if it is invalid for its type."""
    is_int = position.isin(
        [i for i, field in enumerate(_NUMERIC_FIELDS) if field.dataType == schemas.INT]
    )
    value = when(is_int, text.try_cast("int").cast("double")).otherwise(
        text.try_cast("double")
    )
    return coalesce(
        when(~text.rlike(_NON_NUMERIC_CHAR_PATTERN), value),
        when(text.isNotNull(), math.inf),
    )


def _rejection_reason() -> Column:
    """Return the line's first validation error, or null if it is valid."""
    is_invalid = transform("numbers", lambda number: F.abs(number) == math.inf)
    invalid_column = get(
        lit(_NUMERIC_COLUMNS), array_position(is_invalid, True).cast("int") - 1
    )
    return (
        when(~col("accepted"), "missing_columns")
        .when(isnull("fields"), "broken_quoting")
        .when(size("fields") != col("width"), "wrong_field_count")
        .otherwise(concat(lit("not_a_number:"), invalid_column))
    )
