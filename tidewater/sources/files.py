"""Delimited and JSON Lines readers with declared schemas.

No schema is ever inferred: text such as ``007`` must stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options shared by the CSV writer and reader for an exact round trip:
# quotes doubled inside quoted fields, blanks kept, NULL written as an
# unquoted empty field and the empty string as "".
# Timestamps are written with microseconds and their UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}
# On read a NULL is the unquoted empty field; nullValue is set to a string no
# field holds so that a quoted "" stays the empty string.
_NEVER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
             sep: str = ",", multiline: bool = True) -> DataFrame:
    """Read delimited files written by :func:`tidewater.sinks.files.write_csv`.

    ``multiline`` allows line breaks inside quoted fields; each file is then
    read by one task, so large outputs should be written as many part files.
    Rows that do not fit the schema fail the read.
    """
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("header", str(header).lower())
            .option("sep", sep)
            .option("nullValue", _NEVER)
            .option("emptyValue", "")
            .option("multiLine", str(multiline).lower())
            .option("mode", "FAILFAST")
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with a declared schema; malformed lines fail the read."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
