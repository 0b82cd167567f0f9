"""Ingestion of survey answers and companies from stored tables or raw sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from emberline import schemas
from emberline.errors import SourceUnavailableError
from emberline.operators.identifiers import respondent_id
from emberline.sources import company_pages, csv_lines
from emberline.sources.tables import read_answers, read_table
from emberline.storage.releases import Release, publish
from emberline.storage.scratch import job_scratch, stage


@dataclass(frozen=True)
class SourceTable:
    """An input table with its unique `key`, its `origin`, and the records rejected on read."""

    rows: DataFrame
    key: Sequence[str]
    origin: str
    rejected: Mapping[str, DataFrame] = field(default_factory=dict)


def stored_answers(spark: SparkSession, path: str) -> SourceTable:
    """Read answers from a table, quarantining malformed rows. Raise if a column is missing."""
    answers_df, malformed_df = read_answers(spark, path)
    rejected = {} if malformed_df is None else {"unreadable_answers": malformed_df}
    return SourceTable(answers_df, ["source_row"], path, rejected)


def parse_answer_exports(lines_df: DataFrame, origin: str) -> SourceTable:
    """Parse raw CSV export lines into answers, quarantining invalid files and lines."""
    headers_df = stage(csv_lines.read_headers(lines_df))
    parsed_df = stage(csv_lines.parse_lines(lines_df, headers_df))
    rejected_files_df = headers_df.filter("NOT accepted").selectExpr(
        "file_id", "header", "'missing_columns' AS rejection_reason", "missing_columns"
    )
    rejected_lines_df = parsed_df.filter("rejection_reason IS NOT NULL").select(
        *csv_lines.LINE_KEY, "line_text", "rejection_reason"
    )
    return SourceTable(
        parsed_df.filter("rejection_reason IS NULL").drop(
            "rejection_reason", "line_text"
        ),
        csv_lines.LINE_KEY,
        origin,
        {"rejected_files": rejected_files_df, "rejected_lines": rejected_lines_df},
    )


def read_companies(spark: SparkSession, path: str) -> SourceTable:
    """Read the company catalogue from a table. Raise if the table or a column is missing."""
    catalogue_df = read_table(spark, path, schemas.COMPANIES).select(
        schemas.COMPANIES.names
    )
    return SourceTable(catalogue_df, ["company_id"], path)


def parse_company_pages(
    pages_df: DataFrame, origin: str, allow_empty: bool = False
) -> SourceTable:
    """Parse the company service's pages into a catalogue, recording each row's source page.

    Never falls back to a stored catalogue. If no page is valid, raises `SourceUnavailableError`,
    or returns an empty catalogue when `allow_empty` is set.
    """
    parsed_df = stage(company_pages.parse_pages(pages_df))
    if not allow_empty and parsed_df.filter("verdict = 'ok'").isEmpty():
        verdict_counts = dict(parsed_df.groupBy("verdict").count().collect())
        raise SourceUnavailableError(f"{origin} gave no sound page: {verdict_counts}")
    return SourceTable(
        stage(company_pages.latest_companies(parsed_df).drop("fetched_at")),
        ["company_id"],
        origin,
        {"rejected_pages": company_pages.rejected_pages(parsed_df)},
    )


def ingest_exports(lines_df: DataFrame, output_dir: str) -> Release:
    """Publish raw CSV exports as the typed `answers` table, plus the rejected files and lines."""
    with job_scratch(lines_df.sparkSession):
        source = parse_answer_exports(lines_df, "the exports")
        return publish(
            lines_df.sparkSession,
            output_dir,
            {"answers": source.rows, **source.rejected},
        )


def load_survey(spark: SparkSession, path: str, output_dir: str) -> Release:
    """Publish an export in any format as the typed `answers` table, preserving extra columns.

    `respondent_id` is assigned sequentially across files; an existing column of that name is
    renamed to `respondent_id_source`. Records with an unparseable number or the wrong field count
    keep their id and go to `unreadable_answers`. Values aren't validated against their domains.
    """
    with job_scratch(spark):
        answers_df, malformed_df = read_answers(spark, path, "_record")
        tables = {
            name: df.withColumnRenamed("respondent_id", "respondent_id_source")
            .select(respondent_id("_record"), "*")
            .drop("_record")
            for name, df in {
                "answers": answers_df,
                "unreadable_answers": malformed_df,
            }.items()
            if df is not None
        }
        return publish(spark, output_dir, tables)


def load_company_pages(pages_df: DataFrame, output_dir: str) -> Release:
    """Publish the company service's pages as the `companies` table, plus the rejected pages."""
    with job_scratch(pages_df.sparkSession):
        source = parse_company_pages(pages_df, "the company service", allow_empty=True)
        return publish(
            pages_df.sparkSession,
            output_dir,
            {"companies": source.rows, **source.rejected},
        )
