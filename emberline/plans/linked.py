"""The four base tables used to build the analytics tables and the report."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from emberline.operators import enrichment, quality
from emberline.operators.context import build_company_context
from emberline.operators.risk import flag_high_risk, risk_threshold
from emberline.operators.wide_rows import BucketedTable
from emberline.session import run_concurrently
from emberline.sources.tables import DataFolder
from emberline.storage.scratch import stage

_TABLE_NAMES = ("respondents", "companies", "interventions", "monthly_operations")


class DerivedTables(NamedTuple):
    """Release tables by name, with the pre-aggregate and risk threshold used to build them."""

    outputs: dict[str, DataFrame]
    tallied: DataFrame
    threshold: float | None


@dataclass(frozen=True)
class LinkedTables:
    """Respondents linked to companies, with the company catalogue and context tables."""

    respondents: DataFrame
    companies: DataFrame
    interventions: DataFrame
    operations: DataFrame

    @classmethod
    def of(cls, data_folder: DataFolder, extra_columns: bool = False) -> "LinkedTables":
        """Read the four tables from a folder, keeping only their schema columns by default."""
        read = data_folder.read_whole if extra_columns else data_folder.read
        return cls(
            *run_concurrently(
                data_folder.spark, *(partial(read, name) for name in _TABLE_NAMES)
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by their stored table names."""
        return dict(zip(_TABLE_NAMES, vars(self).values(), strict=True))

    def context(self) -> DataFrame:
        """Aggregate interventions and operations to one context row per company."""
        return build_company_context(self.interventions, self.operations)

    def stage_facts(self) -> DataFrame:
        """Join catalogue and context into the company dimension, staged so Spark knows its size."""
        return stage(enrichment.build_company_dimension(self.companies, self.context()))

    def enriched(self, threshold: float | None) -> DataFrame:
        """Return every respondent enriched with a risk flag, company attributes and context."""
        flagged_df = enrichment.prepare_respondents(self.respondents, threshold)
        return enrichment.enrich_respondents(
            enrichment.by_company(flagged_df), self.stage_facts()
        )

    def metrics(self, flagged_df: DataFrame | None = None) -> DataFrame:
        """Compute risk, working-condition and context metrics for companies with complete attributes.

        Uses `flagged_df` if provided, which may hold flagged respondents or their pre-aggregate.
        """
        respondents_df = (
            flag_high_risk(self.respondents) if flagged_df is None else flagged_df
        )
        metrics_df = enrichment.company_metrics(respondents_df, self.companies)
        return enrichment.add_context(metrics_df, self.context())

    def outputs(
        self,
        metrics_df: DataFrame,
        company_dim_df: DataFrame,
        bucketed_respondents: BucketedTable | None = None,
    ) -> dict[str, DataFrame]:
        """Return the six release tables by name. The respondents must already be flagged.

        Pass `bucketed_respondents` to reuse a `by_company` result for the same respondents.
        """
        bucketed_respondents = bucketed_respondents or enrichment.by_company(
            self.respondents
        )
        return self.by_name() | {
            "enriched_respondents": enrichment.enrich_respondents(
                bucketed_respondents, company_dim_df
            ),
            "company_metrics": enrichment.sort_by_risk_desc(metrics_df),
        }

    def derive(self) -> DerivedTables:
        """Compute the risk threshold, flag the respondents, and build the six release tables."""
        threshold, company_dim_df = run_concurrently(
            self.companies.sparkSession,
            partial(risk_threshold, self.respondents),
            self.stage_facts,
        )
        flagged_df = enrichment.prepare_respondents(self.respondents, threshold)
        bucketed_respondents = enrichment.by_company(flagged_df)
        aggregated_df = stage(quality.report_tally(bucketed_respondents.rows))
        metrics_df = enrichment.add_context(
            enrichment.company_metrics(aggregated_df, self.companies), company_dim_df
        )
        outputs = replace(self, respondents=flagged_df).outputs(
            metrics_df, company_dim_df, bucketed_respondents
        )
        return DerivedTables(outputs, aggregated_df, threshold)

    def figures(
        self, aggregated_df: DataFrame, threshold: float | None, ids_are_unique: bool
    ) -> dict[str, Any]:
        """Compute the quality metrics, except row counts, from the respondents' `report_tally`."""
        report_df = quality.build_quality_report(
            aggregated_df, self.companies, self.operations, threshold, ids_are_unique
        )
        return report_df.first().asDict()
