"""Helpers to track which tables a job scans for its writes, including intermediate writes."""

from pyspark.sql import DataFrame, DataFrameWriter


def record_scans(monkeypatch) -> list[str]:
    """Return a list that records the sources of subsequent writes: root paths for file scans, node names otherwise."""
    scans = []

    def wrap_write(original_write):
        def record_and_write(writer, *args, **kwargs):
            scans.extend(_get_plan_sources(writer._df))
            original_write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
        )
    return scans


def count_scans(scans: list[str], source: str) -> int:
    return sum(source in scan for scan in scans)


def _get_plan_sources(df: DataFrame) -> list[str]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        (
            leaf.relation().location().rootPaths().mkString(" ")
            if leaf.nodeName() == "LogicalRelation"
            else leaf.nodeName()
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    ]
