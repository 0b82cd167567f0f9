"""Spark configuration for exercising large-input code paths on small tables."""

from emberline import sizing

# These settings force the query plans meant for very large inputs on just a few thousand rows.
LARGE_INPUT_CONF = {
    sizing.SMALL_INPUT_BYTES: "0",
    sizing.GROUP_ROW_LIMIT: "5",
    sizing.BUCKET_BYTES: "4096",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
