"""Record shaping: flatten nested structs, rows to JSON, UTC dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into ``parent<sep>child`` columns; arrays stay whole."""
    cols: list[Column] = []

    def walk(schema: StructType, path: list[str]):
        for field in schema.fields:
            here = path + [field.name]
            if isinstance(field.dataType, StructType):
                walk(field.dataType, here)
            else:
                ref = F.col(".".join(f"`{p}`" for p in here))
                cols.append(ref.alias(sep.join(here)))

    walk(df.schema, [])
    return df.select(*cols)


def row_json(*cols: Column | str) -> Column:
    """A compact JSON object of the given columns, NULL values kept as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp's instant in UTC, e.g. 2025-01-02T03:04:05.123456Z.

    Built from the microseconds since 1970, so clock changes of the session's
    time zone cannot shift it.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(_DAY_MICROS))
    part = lambda size, count: F.lpad(F.pmod(F.floor(micros / size), F.lit(count)).cast("string"), 2, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), part(3_600_000_000, 24), F.lit(":"), part(60_000_000, 60),
                    F.lit(":"), part(1_000_000, 60), F.lit("."),
                    F.lpad((micros % 1_000_000).cast("string"), 6, "0"), F.lit("Z"))
