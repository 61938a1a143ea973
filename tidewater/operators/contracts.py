"""Column rules of target tables, checked before any write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647


class SchemaContractError(ValueError):
    """Input lacks columns the job requires."""


class LoadRejected(RuntimeError):
    """A strict load found rows or keys that break the target's rules.

    All ``count`` of them lie in the Parquet dataset at ``path``.
    """

    def __init__(self, what: str, count: int, path: str):
        super().__init__(f"{count} {what}, listed in {path}")
        self.count = count
        self.path = path


def refuse_if_any(rows: DataFrame, what: str, path: str) -> None:
    """Write ``rows`` to ``path`` and raise :class:`LoadRejected` if there are any."""
    if not rows.isEmpty():
        rows.write.mode("overwrite").parquet(path)
        raise LoadRejected(what, rows.sparkSession.read.schema(rows.schema).parquet(path).count(), path)


def drop_columns_strict(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop ``columns``, failing when any is absent (Spark's drop ignores them)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaContractError(f"missing columns: {', '.join(missing)}")
    return df.drop(*columns)


def violations(rules: list[tuple[str, Column]]) -> Column:
    """An array naming, in rule order, each rule whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())


def first_violation(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
