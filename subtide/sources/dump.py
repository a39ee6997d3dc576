"""Read and write CRM dumps: one folder of CSV files with headers per table.

Quoting and quote escaping follow RFC 4180, and records end with a line feed. An unquoted empty
field is null; an empty string is written as two double quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subtide.sources import files
from subtide.sources.schemas import CRM_TABLES, to_ddl

CORRUPT_RECORD_COLUMN = "unparsed_record"
FILE_NAME_COLUMN = "file_name"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap their size to bound the work of each read task.
_RECORDS_PER_FILE = 1_000_000


def write_dump(df: DataFrame, dump_path: str, table: str) -> None:
    """Export a raw table in the dump format. Fails instead of overwriting an existing export."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(files.join(dump_path, table))


def read_dump(
    spark: SparkSession, dump_path: str, table: str, line_sep: str = "\n"
) -> DataFrame:
    """Read a table's CSV files with its declared schema. A mismatched header fails the read.

    Adds two columns: ``file_name``, the source file of each record, and ``unparsed_record``, the raw
    text of any malformed record.
    """
    reader = spark.read.schema(
        to_ddl(CRM_TABLES[table] | {CORRUPT_RECORD_COLUMN: "string"})
    ).options(
        **_CSV_OPTIONS | {"lineSep": line_sep},
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # Spark reads any field equal to nullValue as null, even if quoted. A sentinel that matches
        # no real value preserves empty strings, while unquoted empty fields are still read as null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(files.join(dump_path, table)).withColumn(
        FILE_NAME_COLUMN, col("_metadata.file_path")
    )
