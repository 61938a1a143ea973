"""CSV and JSON Lines writers that read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.files import CSV_OPTIONS, TIMESTAMP_FORMAT


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              headers: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text.

    ``headers`` renames columns for the header row only (e.g. to
    "Name of Disease"). NULL is written as an unquoted empty field, the empty
    string as ``""``, blanks are kept and quotes doubled, so
    :func:`tidewater.sources.files.read_csv` restores every value. Where there
    is only one column, a NULL would be a blank line, which readers skip, so
    such a row fails the write.
    """
    out = df
    if len(df.columns) == 1:
        name = df.columns[0]
        out = df.select(F.coalesce(F.col(f"`{name}`"), F.raise_error(F.lit(
            f"NULL in {name}, the only column of a delimited file; add a key column"))).alias(name))
    if headers:
        out = out.withColumnsRenamed(headers)
    (out.write.mode(mode)
     .options(**CSV_OPTIONS)
     .option("header", str(header).lower())
     .option("sep", sep)
     .csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row; NULL fields are kept as null."""
    (df.write.mode(mode).option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
