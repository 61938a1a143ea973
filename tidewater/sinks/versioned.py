"""A Parquet table replaced by whole versions, with an append-only commit log.

Plain Parquet has no atomic overwrite or MERGE. A versioned table writes each
new state to its own folder and then appends one small commit record naming
it; readers follow the newest commit. A failure before the commit leaves the
previous version in force, and a reader never sees a half-written state.
Commits carry the stream and the batch id they apply, so a replayed micro-batch
is recognised and skipped (exactly-once with ``foreachBatch``).

Superseded version folders are left in place for readers still using them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.session import is_missing_table, path_join

_COMMIT_SCHEMA = StructType([
    StructField("version", StringType(), False),
    StructField("number", LongType(), False),
    StructField("stream", StringType(), False),
    StructField("batch_id", LongType(), False),
])


class CommitLog:
    """Small records that say which version folders are in force; a folder without one doesn't count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = path_join(root, "_commits")

    def records(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(self.path)
        except AnalysisException as err:
            if is_missing_table(err):  # no commit yet
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def last(self) -> Row | None:
        return self.records().orderBy(F.desc("number")).first()

    def next_version(self) -> tuple[str, int]:
        """A folder name that no commit has used, and the next commit's number."""
        last = self.last()
        number = 0 if last is None else last["number"] + 1
        return f"v-{number:012d}-{uuid.uuid4().hex[:8]}", number

    def add(self, version: str, number: int, stream: str = "", batch_id: int = 0) -> None:
        record = self.spark.createDataFrame([(version, number, stream, int(batch_id))], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.path)


class JointTables:
    """Parquet tables that change together: one commit covers them all.

    An ``appended`` table has the rows of all commits, a ``replaced`` one those
    of the newest. A stop between two writes leaves folders that no commit
    names, so neither table shows them and the load can simply run again.
    """

    def __init__(self, spark: SparkSession, root: str, appended: dict[str, StructType],
                 replaced: dict[str, StructType]):
        self.spark = spark
        self.root = root
        self.schemas = {**appended, **replaced}
        self._appended = set(appended)
        self._log = CommitLog(spark, root)

    def n_commits(self) -> int:
        return self._log.records().count()

    def read(self, name: str) -> DataFrame:
        versions = [r["version"] for r in self._log.records().orderBy("number").collect()]
        if not versions:
            return self.spark.createDataFrame([], self.schemas[name])
        folders = versions if name in self._appended else versions[-1:]
        return self.spark.read.schema(self.schemas[name]).parquet(*(path_join(self.root, v, name) for v in folders))

    def commit(self, tables: dict[str, DataFrame]) -> None:
        """Write every table's rows, then record them all at once."""
        version, number = self._log.next_version()
        for name, schema in self.schemas.items():
            tables[name].select(*schema.fieldNames()).write.parquet(path_join(self.root, version, name))
        self._log.add(version, number)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._log = CommitLog(spark, root)
        self.rows_read = 0  # input rows of the last streaming run applied to this table

    def last_commit(self) -> Row | None:
        """``version``, ``number``, ``stream`` and ``batch_id`` of the newest commit."""
        return self._log.last()

    def last_batch_id(self) -> int | None:
        commit = self.last_commit()
        return None if commit is None else commit["batch_id"]

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current version; an empty table before the first commit."""
        commit = self.last_commit()
        if commit is None:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(path_join(self.root, commit["version"]))

    def commit(self, df: DataFrame, batch_id: int, stream: str = "") -> None:
        """Write ``df`` as the new version and record it under ``stream`` and ``batch_id``."""
        version, number = self._log.next_version()
        df.select(*self.schema.fieldNames()).write.parquet(path_join(self.root, version))
        self._log.add(version, number, stream, batch_id)
