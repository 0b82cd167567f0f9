"""Predefined queries: functions that take a SparkSession and a data folder and return a DataFrame.

All other parameters have defaults. Queries that publish results accept an `output` folder; if it is
omitted, they write to scratch storage that persists until the application exits. Each module has a
`<module>_sql` counterpart with the equivalent DuckDB SQL, and the tests compare their results.
"""

TOPICS = (
    "batch",
    "quality",
    "linking",
    "catalogue",
    "report",
    "planning",
    "analysis",
    "merges",
    "releases",
    "streams",
    "estimates",
    "learning",
)
