"""Helpers to measure a plan's shuffles when its tables are too large to broadcast."""

from pyspark.sql import DataFrame

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def rows_per_shuffle(df: DataFrame, column: str = "") -> list[int]:
    """Execute ``df`` and return the row count written by each shuffle, optionally only those that output ``column``."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    shuffles = (
        node
        for node in nodes
        if node.nodeName() == "Exchange" and column in node.output().toString()
    )
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]
