"""Layered table storage: ``<root>/<layer>/<table>.parquet`` on any Hadoop file system.

Each table is a Parquet directory named after the table, so a layer can be exposed
table by table under the file stem. Writes overwrite the whole table; partitioned
writes replace only the partitions present in the new data.
"""

from __future__ import annotations

import logging
from zlib import crc32

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

LAYERS = ("raw", "bronze", "silver", "gold", "ml")
LEAST_BUCKETS, ROWS_PER_BUCKET = 8, 250_000


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}.parquet"

    def write(self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Overwrite a table, then return a DataFrame reading what was written."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        try:
            self.read(layer, table)
            return True
        except AnalysisException:
            return False


def buckets_for(rows: int) -> int:
    """Buckets for tables of up to so many rows: enough that no task gets more than about ROWS_PER_BUCKET of one table."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


class BucketedLake(Lake):
    """A lake that stores some tables in buckets of a key, so that joins and aggregates on it need no shuffle.

    ``keys`` maps table names to their key; other tables are stored as in a plain lake. Tables with the
    same number of ``buckets`` join bucket by bucket, so choose it once for all, by the largest table
    (:func:`buckets_for`). What a file holds is only known to the session's catalog, so a new session
    that wants to use the buckets calls :meth:`attach` first; plain reads work without.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], buckets: int):
        super().__init__(spark, root)
        self.keys, self.buckets = keys, buckets

    def table_name(self, layer: str, table: str) -> str:
        return f"{layer}_{table}_{crc32(self.path(layer, table).encode()):08x}"

    def write(self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        key = self.keys.get(table)
        if key is None or partition_by:
            return super().write(df, layer, table, partition_by)
        (df.repartition(self.buckets, key).write.mode("overwrite").bucketBy(self.buckets, key).sortBy(key)
         .option("path", self.path(layer, table)).saveAsTable(self.table_name(layer, table)))     # one file a bucket
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        name = self.table_name(layer, table)
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else super().read(layer, table)

    def attach(self, layer: str, table: str) -> DataFrame:
        """Tell this session's catalog of the buckets of a table that another session wrote."""
        name, key = self.table_name(layer, table), self.keys[table]
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in super().read(layer, table).schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self.path(layer, table)}'")
        return self.read(layer, table)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly inside ``folder`` (hidden ones skipped)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as a plain path if it lies in a mounted file system, where Python can write too; None for other stores."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getPath() if fs.getUri().getScheme() == "file" else None
