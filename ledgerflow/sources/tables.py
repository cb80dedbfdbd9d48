"""Reading the stored tables and publishing new versions of them.

Input tables are Parquet files ``<dir>/<name>.parquet``.  Tables that jobs
write are kept by :class:`TableStore` as immutable versions: every write goes
to a new folder, and only once it has fully committed does it become the
version readers see.  A failed or interrupted write therefore never damages
the table that was there before, and rerunning a write simply publishes
another complete version.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEED_TABLES = ("key_lists", "account_responses", "transaction_pages")
RAW_TABLES = ("raw_accounts", "raw_transactions")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table stored at ``path`` in any Spark data source format."""
    return spark.read.format(fmt).load(path)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM.

    For reports and commit records: unlike ``createDataFrame`` on a Python
    list, no rows go through a Python worker.
    """
    struct = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    values = F.array(*[
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)]) for row in rows
    ])
    return spark.range(1).select(F.inline(values))


def table_write(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Plain table write with any save mode and optional partition columns."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass
class WriteResult:
    name: str
    written: bool
    rows: int | None
    path: str | None


COMMIT_SCHEMA = "version string, rows bigint, path string"


class TableStore:
    """Versioned tables under one warehouse folder.

    Layout: ``<base>/<name>/v=<millis>-<id>/`` holds each version's files and
    ``<base>/<name>/_commits/`` one small JSON record per completed version.
    The record is appended only after the data write has committed, so the
    newest recorded version is always complete; readers never see a
    half-written table.  ``fmt='delta'`` instead overwrites a Delta table in
    place (atomic through its own log), for deployments with that connector.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt
        self._known: dict[str, list] = {}

    def _commits(self, name: str) -> list:
        """Committed versions of ``name``, oldest first (cached per instance)."""
        if name not in self._known:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.base}/{name}/_commits")
                self._known[name] = sorted(log.collect(), key=lambda r: r["version"])
            except AnalysisException:
                return []
        return self._known[name]

    def current_path(self, name: str) -> str | None:
        if self.fmt == "delta":
            return f"{self.base}/{name}" if self._commits(name) else None
        commits = self._commits(name)
        return commits[-1]["path"] if commits else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has never been written under {self.base}")
        return self.spark.read.format(self.fmt).load(path)

    def write(self, name: str, df: DataFrame) -> WriteResult:
        """Publish ``df`` as the new version of ``name``; return its row count.

        The count is observed during the write itself (no second pass).
        """
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        if self.fmt == "delta":
            path = f"{self.base}/{name}"
            observed.write.format("delta").mode("overwrite").option("overwriteSchema", "true").save(path)
        else:
            path = f"{self.base}/{name}/v={version}"
            observed.write.format(self.fmt).mode("errorifexists").save(path)
        rows = int(obs.get["rows"])
        record = literal_rows(self.spark, [(version, rows, path)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.base}/{name}/_commits")
        self._known.pop(name, None)
        return WriteResult(name, True, rows, path)

    def write_if_nonempty(self, name: str, df: DataFrame) -> WriteResult:
        """Write only when ``df`` has rows; an empty input keeps the old table."""
        if df.isEmpty():
            commits = self._commits(name)
            return WriteResult(name, False, commits[-1]["rows"] if commits else None,
                               commits[-1]["path"] if commits else None)
        return self.write(name, df)

    def row_count(self, name: str) -> int | None:
        commits = self._commits(name)
        return commits[-1]["rows"] if commits else None


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Bag union of batches by column name; a column a batch lacks is NULL."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def preview_table(df: DataFrame, n: int = 5) -> tuple[StructType, DataFrame]:
    """A table's schema and its first ``n`` rows, for a quick look."""
    return df.schema, df.limit(n)


def register_views(spark: SparkSession, transactions: DataFrame, accounts: DataFrame) -> None:
    """(Re)point the ``transactions`` and ``accounts`` views used by ad-hoc SQL."""
    transactions.createOrReplaceTempView("transactions")
    accounts.createOrReplaceTempView("accounts")
