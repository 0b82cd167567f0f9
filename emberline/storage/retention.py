"""Find expired paths in an output folder. This module does not delete anything."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from emberline.storage import files
from emberline.storage.releases import (
    STREAM_CHECKPOINT,
    list_unpublished_versions,
    list_published_versions,
)
from emberline.storage.sql_tables import versions_in_use


def find_expired_paths(
    spark: SparkSession, folder: str, keep: int = 1
) -> Iterator[str]:
    """Recursively yield expired markers and subfolders under `folder`, in safe deletion order.

    These are superseded versions, plus output of interrupted runs older than the latest published
    version. The `keep` versions preceding the latest overwrite are retained for readers that still
    have one open or attached in their own catalog, and for a stream about to replay its last batch.
    Any version that a SQL table may reference is also retained.
    """
    if keep < 1:
        raise ValueError("at least one replaced version must be kept")
    published = list_published_versions(spark, folder)
    if not published:
        for name in sorted(files.list_names(spark, folder)):
            if name != STREAM_CHECKPOINT and not files.is_file(
                spark, f"{folder}/{name}"
            ):
                yield from find_expired_paths(spark, f"{folder}/{name}", keep)
        return

    overwrite_indices = [
        i for i, version in enumerate(published) if version.label is None
    ]
    if superseded := published[: max(overwrite_indices, default=0)][:-keep]:
        in_use = versions_in_use(spark, published)
        for version in superseded:
            if version not in in_use:
                yield from (version.marker, version.path)
    yield from (
        v.path
        for v in list_unpublished_versions(spark, folder)
        if v.number < published[-1].number
    )
