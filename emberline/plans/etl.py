"""Main batch ETL job: turns an unvalidated survey export into the published analytics tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from emberline import __version__, schemas
from emberline.functions.hashes import table_checksum
from emberline.functions.months import PLANNING_YEAR, Calendar
from emberline.operators import enrichment, planning, validation
from emberline.operators.assignment import POOL_KEYS, CompanyAssigner
from emberline.operators.identifiers import (
    add_respondent_id,
    has_consecutive_ids,
    id_checksum,
)
from emberline.operators.quality import (
    has_unique_ids,
    report_tally,
    require_publishable,
)
from emberline.operators.risk import risk_threshold
from emberline.plans.gate import (
    REPORT,
    REPORT_FIGURES,
    with_row_counts,
    write_distributions,
)
from emberline.plans.ingest import SourceTable
from emberline.plans.linked import LinkedTables
from emberline.plans.publishing import write_tables
from emberline.session import observe_aggregate, run_concurrently
from emberline.storage.releases import Release
from emberline.storage.resumable import ResumableRelease, resumable_release
from emberline.storage.scratch import job_scratch
from emberline.storage.sql_tables import ContextTables
from emberline.vocabulary import PLANNING_SEED, RESPONDENT_SEED

# Schema for reading a run's report metrics back from its JSON file.
RUN_FIGURES = schemas.record(
    REPORT_FIGURES,
    source_file=schemas.STRING,
    company_source=schemas.STRING,
    source_rows=schemas.LONG,
    columns_source=schemas.INT,
    columns_enriched=schemas.INT,
    metric_rows=schemas.LONG,
)


@dataclass(frozen=True)
class EtlOptions:
    """Sampling, validation and output settings for an ETL run.

    With `strict`, the run fails on the first input check that finds errors. Otherwise invalid rows
    are quarantined and reported. The two context tables are written to `database`, which defaults
    to the current one. With `resume=False`, the run ignores checkpoints from an interrupted run.
    """

    seed: int = RESPONDENT_SEED
    planning_seed: int = PLANNING_SEED
    calendar: Calendar = PLANNING_YEAR
    strict: bool = False
    file_format: str = "csv"
    database: str | None = None
    resume: bool = True


def run_etl(
    answers: SourceTable,
    companies: SourceTable,
    output: str,
    interventions: DataFrame | None = None,
    operations: DataFrame | None = None,
    options: EtlOptions = EtlOptions(),
) -> ResumableRelease:
    """Validate answers, assign ids and companies, flag risk, enrich, and publish to `output`.

    Context tables that aren't supplied are generated from the company metrics. The release contains
    `respondents`, `companies`, `enriched_respondents`, `company_metrics`, `interventions` and
    `monthly_operations`, the quality report, and Parquet tables of all rejected records.

    If the run is interrupted or fails the quality gate, the previous release stays in place. A
    rerun with the same options and the same rows in every input skips completed steps.
    """
    spark = answers.rows.sparkSession
    inputs = _EtlInputs(answers, companies, interventions, operations, options)
    with job_scratch(spark), ContextTables(spark, options.database) as sql:
        catalogue = _validate_inputs(answers, companies, options.strict)
        assigner = CompanyAssigner(
            validation.filter_valid_rows(
                catalogue, validation.company_rejection_reason()
            )
        )
        with resumable_release(
            spark, output, inputs.describe if options.resume else None
        ) as run:
            (flagged, threshold), _ = run_concurrently(
                spark,
                partial(
                    _build_flagged_respondents, run, answers, assigner, options.seed
                ),
                partial(_audit_inputs, run, inputs, assigner),
            )
            _, quality_metrics = run_concurrently(
                spark,
                partial(run.write, "respondents", flagged, options.file_format),
                partial(
                    _write_analytics, run, sql, inputs, flagged, catalogue, threshold
                ),
            )
            report = {
                "source_file": answers.origin,
                "company_source": companies.origin,
                "output": output,
                "context_database": sql.database,
                "seed": options.seed,
                "planning_seed": options.planning_seed,
                "source_rows": run.rows_of("respondents")
                + run.rows_of("rejected_answers"),
                "columns_source": len(answers.rows.columns) - len(answers.key),
                "columns_enriched": len(run.read("enriched_respondents").columns),
                "metric_rows": run.rows_of("company_metrics"),
            }
            run.write_document(
                REPORT,
                report | with_row_counts(quality_metrics, run.rows_of),
                RUN_FIGURES,
            )
    return run


@dataclass(frozen=True)
class _EtlInputs:
    """The input tables and options that determine a run's output."""

    answers: SourceTable
    companies: SourceTable
    interventions: DataFrame | None
    operations: DataFrame | None
    options: EtlOptions

    def describe(
        self, get_answers_checksum: Callable[[], str | None] | None = None
    ) -> dict[str, Any]:
        """Return a fingerprint of the inputs: the options and each table's schema and checksum.

        If given, `get_answers_checksum` supplies the answers' checksum, avoiding a separate scan.
        """
        tables = {
            "answers": self.answers.rows,
            "companies": self.companies.rows,
            "interventions": self.interventions,
            "operations": self.operations,
            **self.answers.rejected,
            **self.companies.rejected,
        }

        def fingerprint_table(name: str) -> list | None:
            if (df := tables[name]) is None:
                return None
            if name == "answers" and get_answers_checksum:
                return [str(df.dtypes), get_answers_checksum()]
            return [str(df.dtypes), df.agg(table_checksum(df)).first()[0]]

        spark = self.answers.rows.sparkSession
        fingerprints = run_concurrently(
            spark, *(partial(fingerprint_table, name) for name in tables)
        )
        return dict(zip(tables, fingerprints, strict=True)) | {
            "origins": [self.answers.origin, self.companies.origin, *self.answers.key],
            "options": repr(replace(self.options, resume=True)),
            "database": self.options.database or spark.catalog.currentDatabase(),
            "version": __version__,
        }


def _audit_inputs(
    run: ResumableRelease, inputs: _EtlInputs, draw: CompanyAssigner
) -> None:
    """Write the audit tables and record the input fingerprint, sharing one scan of the answers."""
    observed_df, get_checksum = observe_aggregate(
        inputs.answers.rows, table_checksum(inputs.answers.rows)
    )
    answers = replace(inputs.answers, rows=observed_df)
    write_audit_tables = partial(_write_findings, run, answers, inputs.companies, draw)

    def write_and_get_checksum() -> str | None:
        write_audit_tables()
        return get_checksum()

    if run.is_resumed:
        write_audit_tables()
    else:
        run.record_inputs(inputs.describe(write_and_get_checksum))


def _write_analytics(
    run: ResumableRelease,
    sql: ContextTables,
    inputs: _EtlInputs,
    flagged: DataFrame,
    catalogue: DataFrame,
    threshold: float | None,
) -> dict[str, Any]:
    """Enforce the quality gate, write the downstream tables, and return the quality metrics."""
    get_bucketed_respondents = cache(partial(enrichment.by_company, flagged))
    aggregated_df = run.stage(
        "tally",
        lambda: report_tally(
            get_bucketed_respondents().rows, id_checksum=id_checksum()
        ),
    )
    metrics_df, ids_are_unique, _ = run_concurrently(
        run.spark,
        lambda: run.stage(
            "metrics", lambda: enrichment.company_metrics(aggregated_df, catalogue)
        ),
        lambda: run.step(
            "unique_ids",
            lambda: has_consecutive_ids(aggregated_df) or has_unique_ids(flagged),
        ),
        partial(write_distributions, run, aggregated_df),
    )
    context_dfs = _resolve_context_tables(run, metrics_df, inputs)
    tables = LinkedTables(flagged, catalogue, *context_dfs)
    quality_metrics, company_dim_df = run_concurrently(
        run.spark,
        lambda: run.step(
            "gate", partial(tables.figures, aggregated_df, threshold, ids_are_unique)
        ),
        lambda: run.stage(
            "facts",
            lambda: enrichment.build_company_dimension(catalogue, tables.context()),
        ),
    )
    require_publishable(quality_metrics)

    outputs = tables.outputs(
        enrichment.add_context(metrics_df, company_dim_df),
        company_dim_df,
        get_bucketed_respondents(),
    )
    del outputs["respondents"]
    run_concurrently(
        run.spark,
        partial(write_tables, run, outputs, inputs.options.file_format),
        partial(sql.write, *context_dfs, run.path),
    )
    return quality_metrics


def _validate_inputs(
    answers: SourceTable, companies: SourceTable, strict: bool
) -> DataFrame:
    """Raise on fatal input errors and return the catalogue with only its schema columns."""
    validation.require_columns(answers.rows, schemas.ANSWERS.names, answers.origin)
    if strict:
        validation.require_valid_answers(answers.rows)
    validation.require_columns(
        companies.rows, schemas.COMPANIES.names, companies.origin
    )
    validation.require_unique_key(companies.rows, "company_id")
    if strict:
        for name, rejected_df in {**answers.rejected, **companies.rejected}.items():
            validation.require_no_findings(rejected_df, f"there are {name}")
        validation.require_valid_companies(companies.rows, answers.rows)
    return companies.rows.select(schemas.COMPANIES.names)


def _rename_conflicting_columns(answers: SourceTable) -> DataFrame:
    """Add a `_source` suffix to input columns whose names collide with columns the job adds."""
    reserved_names = {
        *enrichment.ADDED_COLUMNS,
        "candidate_count",
        "candidate_no",
        "rejection_reason",
    }
    conflicting_names = (
        name for name in answers.rows.columns if name.lower() in reserved_names
    )
    return answers.rows.withColumnsRenamed(
        {name: f"{name}_source" for name in conflicting_names}
    )


def _build_flagged_respondents(
    run: ResumableRelease, answers: SourceTable, draw: CompanyAssigner, seed: int
) -> tuple[DataFrame, float | None]:
    """Return the accepted answers with id, company and risk flag, and the risk threshold."""
    if run.takes_over("respondents"):
        respondents_df = run.read("respondents")
    else:
        valid_df = validation.filter_valid_rows(
            _rename_conflicting_columns(answers), validation.answer_rejection_reason()
        )
        assigned_df = draw.assign(valid_df, answers.key, seed).filter(
            "candidate_count > 0"
        )
        respondents_df = add_respondent_id(
            assigned_df.drop("candidate_count"), answers.key
        ).drop(*answers.key)
    threshold = run.step("threshold", partial(risk_threshold, respondents_df))
    return enrichment.prepare_respondents(respondents_df, threshold), threshold


def _resolve_context_tables(
    run: ResumableRelease, metrics_df: DataFrame, inputs: _EtlInputs
) -> list[DataFrame]:
    """Return the interventions and operations tables, generating any that weren't supplied."""
    scored_df = planning.score_pressure(metrics_df)
    options = inputs.options
    build_interventions = partial(
        planning.plan_interventions, scored_df, options.calendar, options.planning_seed
    )
    build_operations = partial(planning.project_operations, scored_df, options.calendar)

    def get_or_build(
        supplied_df: DataFrame | None, step_name: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        if supplied_df is not None:
            return supplied_df
        return run.stage(step_name, lambda: planning.round_for_publishing(build()))

    return run_concurrently(
        run.spark,
        partial(get_or_build, inputs.interventions, "plan", build_interventions),
        partial(get_or_build, inputs.operations, "projection", build_operations),
    )


def _write_findings(
    release: Release,
    answers: SourceTable,
    companies: SourceTable,
    draw: CompanyAssigner,
) -> None:
    """Write the audit tables: rejected records, uncovered pools and company lineage."""
    unmatched_reason = when(col("candidate_count") == 0, "no_eligible_company")
    rejection_reason = coalesce(validation.answer_rejection_reason(), unmatched_reason)
    with_counts_df = draw.count_candidates(_rename_conflicting_columns(answers))
    audit_tables = {
        **answers.rejected,
        **companies.rejected,
        "rejected_answers": validation.filter_rejected_rows(
            with_counts_df, rejection_reason
        ).drop("candidate_count"),
        "unusable_companies": validation.filter_rejected_rows(
            companies.rows, validation.company_rejection_reason()
        ),
    }
    if "company_source" in companies.rows.columns:
        audit_tables["company_origins"] = companies.rows.drop(
            *schemas.COMPANIES.names[1:]
        )
    release.write_all(audit_tables)

    unmatched_df = release.read("rejected_answers").filter(
        "rejection_reason = 'no_eligible_company'"
    )
    release.write(
        "uncovered_pools",
        unmatched_df.groupBy(POOL_KEYS).agg(count("*").alias("survey_rows")),
    )
