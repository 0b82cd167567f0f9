"""Jobs that export tables to downstream systems and consumers."""

from pyspark.sql import DataFrame

from emberline import schemas
from emberline.operators.identifiers import pseudonymise, find_unpseudonymised
from emberline.storage.releases import Release, new_version, publish
from emberline.storage.scratch import stage_if_large
from emberline.storage.sql_tables import MONTH_COLUMNS, ContextTables


def publish_context_tables(
    interventions_df: DataFrame,
    operations_df: DataFrame,
    output_dir: str,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the two SQL context tables, stored under `output_dir`, and return them by name."""
    spark = interventions_df.sparkSession
    with ContextTables(spark, database) as context_tables, new_version(
        spark, output_dir
    ) as version_dir:
        context_tables.write(interventions_df, operations_df, version_dir)
    return {name: spark.table(context_tables.full_name(name)) for name in MONTH_COLUMNS}


def export_catalogue(companies_df: DataFrame, output_dir: str) -> Release:
    """Publish `companies_df` as JSON Lines in the company service's record format.

    Records are sorted by size and id. The export is a valid catalogue input for the batch job.
    """
    sorted_df = companies_df.select(schemas.COMPANIES.names).orderBy(
        "company_size", "company_id"
    )
    return publish(
        companies_df.sparkSession, output_dir, {"companies": sorted_df}, "jsonl"
    )


def publish_pseudonyms(organisations_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish a pseudonymised catalogue and return the table that maps it to register ids.

    The catalogue is written to the `public` subdirectory and contains no names or register ids.
    Organisations excluded because of their size are written to the `internal` subdirectory.
    """
    spark = organisations_df.sparkSession
    mapping_df = stage_if_large(pseudonymise(organisations_df))
    publish(
        spark,
        f"{output_dir}/internal",
        {"left_out": find_unpseudonymised(organisations_df)},
    )
    publish(spark, f"{output_dir}/public", {"catalogue": mapping_df.drop("org_id")})
    return mapping_df
