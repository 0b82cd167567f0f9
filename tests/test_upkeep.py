"""Tests for maintaining a release and its SQL tables across refreshes, interruptions and cleanup."""

import shutil
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from emberline.errors import ConcurrentWriteError
from emberline.plans.exports import publish_context_tables
from emberline.storage import files
from emberline.storage.releases import new_version, list_published_versions
from emberline.storage.resumable import resumable_release
from tests import rows
from tests.rows import values


@pytest.fixture
def database() -> str:
    return f"upkeep_{uuid4().hex}"


@pytest.fixture
def context(spark) -> tuple:
    interventions_df = rows.table(spark, "interventions", [rows.intervention("I")])
    operations_df = rows.table(
        spark, "monthly_operations", [rows.operations("A", pressure=None)] * 2
    )
    return interventions_df.withColumn("owner", lit("x")), operations_df


def test_resumable_release_is_not_published_after_concurrent_write(spark, output):
    with pytest.raises(ConcurrentWriteError), resumable_release(spark, output, None):
        with new_version(spark, output) as concurrent_version_path:
            pass
    assert [version.path for version in list_published_versions(spark, output)] == [
        concurrent_version_path
    ]
