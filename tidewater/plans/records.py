"""Jobs that recover structured records from text produced by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.literals import (ROW_WRAPPER_PREFIX, ROW_WRAPPER_SUFFIX, python_literal_to_json,
                                          strip_wrapper)

PYTHON_RECORD_SCHEMA = "id BIGINT, first_name STRING, last_name STRING, sex STRING, notes STRING, smoker BOOLEAN"


def parse_python_records(texts: DataFrame, text_col: str = "text",
                         schema: StructType | str = PYTHON_RECORD_SCHEMA) -> DataFrame:
    """Parse record text written as Python literals into typed columns.

    The text is converted to JSON token by token (quoted text untouched,
    bare None/True/False mapped) and parsed with the declared schema.
    """
    parsed = F.from_json(python_literal_to_json(F.col(text_col)), schema)
    return texts.select(parsed.alias("r")).select("r.*")


def unwrap_payloads(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``id, payload``: the JSON payload inside the cursor wrapper and the id
    parsed from it; payload NULL when the wrapper is not whole."""
    payload = strip_wrapper(F.col(text_col), ROW_WRAPPER_PREFIX, ROW_WRAPPER_SUFFIX)
    return texts.select(F.get_json_object(payload, "$.id").cast("bigint").alias("id"),
                        payload.alias("payload"))
