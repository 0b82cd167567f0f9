"""Row factories and DataFrame helpers for tests. All data is synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline import schemas
from emberline.session import create_literal_df

BASE_DATE = datetime(2026, 1, 5, tzinfo=UTC)


def day_offset(days: float) -> datetime:
    return BASE_DATE + timedelta(days=days)


def answers(**given) -> dict:
    defaults = dict.fromkeys(schemas.ANSWERS.names, 5.0) | {
        "gender": "Female",
        "job_role": "DevOps",
        "company_size": "Large",
        "work_mode": "Remote",
        "burnout_level": "Low",
        "has_therapy": 0,
        "seeks_professional_help": 0,
    }
    return defaults | given


def make_respondent(
    respondent_number: int, company_id: str = "A", score: float = 5.0, **given
) -> dict:
    keys = {"respondent_id": f"RSP-{respondent_number}", "company_id": company_id}
    return keys | answers(burnout_score=score, **given)


def submission(
    submission_id: int, respondent_number: int, at: float = 0, **given
) -> dict:
    metadata = {
        "submission_id": submission_id,
        "submitted_at": day_offset(at),
        "received_at": day_offset(at),
    }
    return metadata | make_respondent(respondent_number, **given)


def company(company_id: str | None, **given) -> dict:
    defaults = {
        "company_id": company_id,
        "company_alias": f"Alias {company_id}",
        "company_size": "Large",
        "supported_roles": "DevOps|QA Engineer",
        "primary_segment": "Games",
        "remote_policy": "Anywhere",
        "country": "Valdoria",
        "city": "Norton",
        "region": "North",
        "latitude": 1.5,
        "longitude": 2.5,
        "timezone": "North/Zone_1",
    }
    return defaults | given


def page(page_id: int, body: list | str | None, at: float = 0) -> dict:
    return {
        "page_id": page_id,
        "source_url": f"https://companies.example/{page_id}",
        "fetched_at": day_offset(at),
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def intervention(intervention_id: str, company_id: str | None = "A", **given) -> dict:
    defaults = {
        "intervention_id": intervention_id,
        "company_id": company_id,
        "intervention_type": "Overtime control",
        "start_month": "2026-01",
        "end_month": "2026-03",
        "target_role": "All roles",
        "target_work_mode": "All",
        "expected_impact": 0.1,
        "monthly_cost": 100.0,
        "status": "Active",
        "coverage_percent": 50.0,
    }
    return defaults | given


def change(change_id: int, intervention_id: str, at: float, **given) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": day_offset(at),
        "is_delete": False,
    }
    return metadata | intervention(intervention_id, **given)


def make_delete_event(change_id: int, intervention_id: str, at: float) -> dict:
    metadata = {"change_id": change_id, "changed_at": day_offset(at), "is_delete": True}
    return metadata | {"intervention_id": intervention_id}


def operations(
    company_id: str, month: str = "2026-01", pressure: float | None = 60.0
) -> dict:
    defaults = dict.fromkeys(schemas.MONTHLY_OPERATIONS.names, 1.0)
    overrides = {
        "company_id": company_id,
        "period_month": month,
        "deadline_pressure_index": pressure,
    }
    return defaults | overrides


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    schema = schemas.TABLES[table_name]
    return create_literal_df(
        spark, ([row.get(n) for n in schema.names] for row in rows), schema
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write `rows` to a Parquet file using the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name])),
        path,
    )


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given input tables to `folder` as Parquet and return its path."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `columns` into a dict indexed by `key`, asserting that keys are unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
