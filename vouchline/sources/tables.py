"""Load a job's input tables from Parquet paths, database tables or DataFrames."""

import hashlib
from collections.abc import Iterable, Mapping
from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession

from vouchline.operators.dimensions import KeyStatistics
from vouchline.session import run_concurrently
from vouchline.sources import folders
from vouchline.sources.jdbc import DatabaseTable
from vouchline.sources.schemas import INPUT_SCHEMAS, enforce_schema

Location = str | PathLike | DatabaseTable | DataFrame
Source = str | PathLike | Mapping[str, Location]


def locations(folder: str | PathLike, **overrides: Location) -> dict[str, Location]:
    """Map each table to ``<folder>/<name>.parquet``, unless overridden by a path, database table or DataFrame."""
    unknown_tables = sorted(overrides.keys() - INPUT_SCHEMAS.keys())
    if unknown_tables:
        raise ValueError(f"no such input table: {', '.join(unknown_tables)}")
    return {**{name: f"{folder}/{name}.parquet" for name in INPUT_SCHEMAS}, **overrides}


class Tables:
    """Expose the input tables as attributes: ``tables.trips``, ``tables.participants`` and so on.

    ``source`` is a folder of Parquet tables or a mapping like the one ``locations`` returns. Every table is validated
    against its declared schema: ``required_tables`` eagerly and concurrently, the others on first access.
    ``statistics`` holds the key statistics collected for each table during the run.
    """

    def __init__(self, spark: SparkSession, source: Source, *required_tables: str):
        self.spark = spark
        self._locations = (
            dict(source) if isinstance(source, Mapping) else locations(source)
        )
        self._opened: dict[str, DataFrame] = {}
        self.statistics = {
            name: KeyStatistics(partial(getattr, self, name)) for name in INPUT_SCHEMAS
        }
        self.require(required_tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            location = self._locations[name]
            if isinstance(location, DatabaseTable):
                location = location.read(self.spark, INPUT_SCHEMAS[name])
            df = (
                location
                if isinstance(location, DataFrame)
                else self.spark.read.parquet(str(location))
            )
            self._opened[name] = enforce_schema(df, INPUT_SCHEMAS[name], name)
        return self._opened[name]

    def require(self, names: Iterable[str]) -> None:
        """Open these tables eagerly, so that a ``SchemaMismatchError`` fails the job before it writes anything."""
        run_concurrently(
            self.spark,
            *(
                partial(getattr, self, name)
                for name in sorted(set(names) - self._opened.keys())
            ),
        )

    def reopened(self) -> "Tables":
        """Return a copy with the open tables' file listings refreshed, for streams that run across warehouse loads."""
        return Tables(self.spark, self._locations, *self._opened)

    def replacing(self, **tables: Location) -> "Tables":
        """Return a copy with the given tables overridden."""
        updated = Tables(self.spark, {**self._locations, **tables})
        updated._opened |= {
            name: df for name, df in self._opened.items() if name not in tables
        }
        updated.statistics |= {
            name: stats for name, stats in self.statistics.items() if name not in tables
        }
        return updated

    def filtered(self, **predicates: Column) -> "Tables":
        """Return a copy with the given tables filtered. Statistics of the unfiltered tables still apply."""
        filtered_tables = self.replacing(
            **{
                name: getattr(self, name).where(expr)
                for name, expr in predicates.items()
            }
        )
        filtered_tables.statistics = self.statistics
        return filtered_tables

    def edition(self, *names: str) -> str | None:
        """Return a fingerprint that changes whenever these tables' files do, or None if any was not given as a path."""
        paths = {name: self._locations[name] for name in names}
        if not all(isinstance(path, str | PathLike) for path in paths.values()):
            return None
        files = [sorted(getattr(self, name).inputFiles()) for name in names]
        mtimes = [
            sorted(folders.get_modification_times(self.spark, str(path)).items())
            for path in paths.values()
        ]
        return hashlib.sha256(repr((files, mtimes)).encode()).hexdigest()[:16]
