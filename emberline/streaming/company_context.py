"""Maintain per-company intervention summaries from the intervention change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from emberline.operators.context import summarize_interventions
from emberline.operators.joins import lookup
from emberline.plans.merges import InterventionStore
from emberline.schemas import BOOLEAN, DOUBLE, INTERVENTIONS, LONG, STRING, record
from emberline.session import run_concurrently
from emberline.storage.incremental import KeyedTable
from emberline.streaming.job import StreamJob

_SUMMARY_SCHEMA = record(
    company_id=STRING,
    interventions_total=LONG,
    active_interventions=LONG,
    planned_monthly_cost=DOUBLE,
    avg_intervention_coverage=DOUBLE,
    max_expected_impact=DOUBLE,
)
_INTERVENTION_STATE_SCHEMA = record(INTERVENTIONS, is_delete=BOOLEAN)


class CompanyContextJob(StreamJob):
    """Merge changes into the stored interventions and recompute the affected companies' summaries.

    Reassigning an intervention affects both the old and the new company. Companies with no
    remaining interventions are excluded from the result. Interventions are stored twice, bucketed
    by id and by company, so a batch reads only the buckets of the affected ids and companies.
    """

    def __init__(self, folder: str, interventions: DataFrame):
        super().__init__(interventions.sparkSession, folder)
        self._interventions = InterventionStore(self.spark, folder)
        self._summary = KeyedTable(
            self.spark, f"{folder}/summary", _SUMMARY_SCHEMA, ["company_id"]
        )
        key = ["company_id", "intervention_id"]
        self._by_company = KeyedTable(
            self.spark, f"{folder}/by_company", _INTERVENTION_STATE_SCHEMA, key, key[:1]
        )
        initial_state_df = interventions.withColumn("is_delete", lit(False))
        run_concurrently(
            self.spark,
            lambda: self._interventions.initialise(interventions),
            lambda: self._by_company.initialise(initial_state_df),
            lambda: self._summary.initialise(summarize_interventions(interventions)),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        applied_df = self._interventions.merge(batch_df, batch_id)
        tombstones_df = applied_df.filter(
            "previous_company_id IS DISTINCT FROM company_id"
        ).selectExpr(
            "previous_company_id AS company_id", "intervention_id", "true AS is_delete"
        )
        changes_df = applied_df.unionByName(tombstones_df, allowMissingColumns=True)
        upserted_df = self._by_company.upsert(changes_df.dropna(subset="company_id"))
        affected_ids_df = upserted_df.select("company_id").distinct()
        current_df = self._by_company.read(affected_ids_df).filter("NOT is_delete")
        affected_df = lookup(current_df, affected_ids_df, "company_id", "left_semi")
        self._summary.upsert(
            affected_ids_df.join(
                summarize_interventions(affected_df), "company_id", "left"
            )
        )

    def result(self) -> DataFrame:
        return self._summary.read().filter("interventions_total > 0")
