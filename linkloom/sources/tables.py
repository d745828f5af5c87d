"""Access to the Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def datasets(spark: SparkSession, base: str) -> DataFrame:
    """The graph catalogue (one row per graph, a handful of rows).

    It is broadcast wherever it is joined: its size is the number of graphs,
    which does not grow with the data.
    """
    return F.broadcast(read_table(spark, base, "datasets").select("dataset", "kind", "snapshot_at"))


#: Bytes of input files for each task of a job that sorts or groups them.
TASK_BYTES = 8 << 20


def task_count(spark: SparkSession, base: str, *tables: str) -> int:
    """How many tasks should share the rows of ``tables``, by the size of their files."""
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    size = 0
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{table}.parquet")
        size += path.getFileSystem(configuration).getContentSummary(path).getLength()
    return size // TASK_BYTES + 1


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to that many tasks, if these are more than Spark would use by itself.

    Otherwise the memory of each task would grow with the input.
    """
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
