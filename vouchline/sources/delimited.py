"""Read and write extracts as CSV files with a header.

The dialect matches database bulk exports: quotes are doubled inside quoted fields, an empty field is null and ``""``
is an empty string. Fields may contain line breaks, so each file is read by a single task; large extracts are split
across multiple files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vouchline.sources.schemas import STRING, schema

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_extract(df: DataFrame, folder: str) -> None:
    df.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(folder)


def read_extract(
    spark: SparkSession, folder: str, expected_schema: StructType
) -> DataFrame:
    """Read the expected columns plus ``raw_record``, which holds the text of malformed records and is otherwise null.

    Malformed records keep any fields that could be parsed. The read fails if the header differs from
    ``expected_schema``.
    """
    # Spark reads empty fields and values equal to nullValue as null, so use a random UUID that no real value matches.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        folder,
        schema(expected_schema, raw_record=STRING),
        columnNameOfCorruptRecord="raw_record",
    )
