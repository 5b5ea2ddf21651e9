"""Read and write relational database tables through Spark's JDBC data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchline.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, enforce_schema

JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    Attributes:
        url: The JDBC URL.
        options: Additional JDBC options, such as ``user`` and ``password``.
        connections: The maximum number of tasks that read or write concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def quote(self, column: str) -> str:
        """Quote a column name for use in a query on a table that Spark created."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote_char}{column}{quote_char}"

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        expected_schema: StructType,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Read a table and validate it against ``expected_schema``.

        If given, ``partition_column`` must be an integer, date or timestamp column. Its range is split across parallel
        connections.
        """
        df = enforce_schema(self._load(spark, table), expected_schema, table)
        predicates = (
            self._slices(spark, table, partition_column) if partition_column else None
        )
        return (
            self._load(spark, table, predicates).select(expected_schema.names)
            if predicates
            else df
        )

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        expected_schema: StructType,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read its result as a table."""
        return self.read_table(
            spark, f"({query}) queried", expected_schema, partition_column
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the row count, computed by the database."""
        return int(
            self._load(
                spark, f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
            ).first()[0]
        )

    def replace_table(self, df: DataFrame, table: str) -> None:
        self._save(df, table, "overwrite")

    def append(self, df: DataFrame, table: str) -> None:
        self._save(df, table, "append")

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "fetchsize": str(JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        properties = {
            "batchsize": str(JDBC_BATCH_SIZE),
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, properties)

    def _slices(self, spark: SparkSession, table: str, column: str) -> list[str] | None:
        """Build one partition predicate per connection. Spark's ``partitionColumn`` does not support TIMESTAMP_NTZ."""
        quoted_col = self.quote(column)
        bounds_query = f"(SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}) ends"
        low, high = self._load(spark, bounds_query).first()
        if low is None or self.connections == 1:
            return None
        boundaries = [
            _to_jdbc_literal(low + (high - low) * i // self.connections)
            for i in range(1, self.connections)
        ]
        inner_ranges = [
            f"{quoted_col} >= {lower} AND {quoted_col} < {upper}"
            for lower, upper in pairwise(boundaries)
        ]
        return [
            f"{quoted_col} < {boundaries[0]} OR {quoted_col} IS NULL",
            *inner_ranges,
            f"{quoted_col} >= {boundaries[-1]}",
        ]


@dataclass(frozen=True)
class DatabaseTable:
    """A database table used as a job's input location."""

    database: Database
    name: str

    def read(self, spark: SparkSession, expected_schema: StructType) -> DataFrame:
        """Read the table in parallel, partitioned by its first long or timestamp column.

        Many databases ignore case or trailing spaces when comparing strings. String columns are therefore wrapped in a
        no-op expression to prevent predicate pushdown. Numeric and temporal predicates are still pushed down.
        """
        partition_column = next(
            (
                col.name
                for col in expected_schema
                if col.dataType in (LONG, TIMESTAMP_NTZ)
            ),
            None,
        )
        string_exprs = {
            col.name: F.concat(col.name, F.lit(""))
            for col in expected_schema
            if col.dataType == STRING
        }
        return self.database.read_table(
            spark, self.name, expected_schema, partition_column
        ).withColumns(string_exprs)

    def append(self, df: DataFrame) -> None:
        self.database.append(df, self.name)


def _to_jdbc_literal(value: int | date | datetime) -> str:
    """Format a value as a literal in JDBC escape syntax, which is portable across databases."""
    if isinstance(value, datetime):
        return f"{{ts '{value:%Y-%m-%d %H:%M:%S}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)
