"""Per-step state of iterative jobs, written to the shared checkpoint folder.

Every completed step is a Parquet table ``<folder>/step=<k>`` committed with
Spark's ``_SUCCESS`` marker.  Reading the table back cuts the lineage (the
plan of step k no longer contains steps 0..k-1), and a job started again
with the same folder resumes from its last committed step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.session import checkpoint_root


#: Tables of at most this many rows (two or three numbers each) are sent to every task; larger ones are joined where they lie.
BROADCAST_ROWS = 20_000


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` for the smaller side of a join, given that it has at most ``rows`` rows.

    A larger one never goes through the driver, however few bytes Spark finds
    in it: over many steps that would add up to many times the table.
    """
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df.hint("shuffle_hash")


def _buckets(spark: SparkSession) -> int:
    """As many as Spark's own shuffles have, so that both sides of a join match."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_buckets(df: DataFrame, folder: str, key: str) -> None:
    name = f"linkloom_{uuid.uuid4().hex}"
    options = {"path": folder, "compression": "zstd"}
    df.write.format("parquet").bucketBy(_buckets(df.sparkSession), key).options(**options).saveAsTable(name)
    df.sparkSession.sql(f"drop table {name}")  # its files stay


def _read_buckets(spark: SparkSession, folder: str, schema: StructType, key: str) -> DataFrame:
    name = f"linkloom_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"create table {name} ({columns}) using parquet clustered by ({key}) into {_buckets(spark)} buckets location '{place}'")
    table = spark.table(name)
    spark.sql(f"drop table {name}")
    return table


def dealt(df: DataFrame, key: str, together: bool = False) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, dealt out by ``key``: joins on ``key`` leave its rows in place.

    ``together`` tells that the rows of each key are in one partition already.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/linkloom/scratch/{uuid.uuid4().hex}"
    _write_buckets(df if together else df.repartition(_buckets(df.sparkSession), key), folder, key)
    return _read_buckets(df.sparkSession, folder, df.schema, key)


class StepStore:
    """Committed iteration states of one run, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Without a ``folder``, a new one under the checkpoint folder that holds the latest state only; others hold two."""
        self.spark = spark
        self.kept = 1 if folder is None else 2
        self.written: set[int] = set()
        self.folder = (folder or f"{checkpoint_root(spark)}/linkloom/scratch/{uuid.uuid4().hex}").rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def path(self, step: int) -> str:
        return f"{self.folder}/step={step:06d}"

    def committed(self, step: int) -> bool:
        fs, p = self._fs(f"{self.path(step)}/_SUCCESS")
        return bool(fs.exists(p))

    def last_committed(self) -> int | None:
        """The largest step with a committed table, or None."""
        fs, root = self._fs(self.folder)
        if not fs.exists(root):
            return None
        best = None
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("step=") and st.isDirectory():
                k = int(name[5:])
                if (best is None or k > best) and self.committed(k):
                    best = k
        return best

    def save(self, step: int, df: DataFrame, *partition_by: str, key: str | None = None) -> DataFrame:
        """Write the state of ``step`` and read it back, with a ``key`` dealt out as by ``dealt``.

        The table gets its name when it is complete.  If another run of the
        same job completed the step meanwhile, that one's table is used.
        """
        if not self.committed(step):
            draft = f"{self.folder}/draft-{uuid.uuid4().hex}"
            if key is None:
                df.write.parquet(draft, partitionBy=list(partition_by) or None)
            else:
                # keys in order take little room, and later steps keep the order
                _write_buckets(df if step else df.sortWithinPartitions(key), draft, key)
            fs, source = self._fs(draft)
            _, target = self._fs(self.path(step))
            if self.committed(step) or not fs.rename(source, target):
                fs.delete(source, True)
            else:
                self.written.add(step)
            if step - self.kept in self.written:
                fs.delete(self._fs(self.path(step - self.kept))[1], True)
        if key is not None and step in self.written:
            return _read_buckets(self.spark, self.path(step), df.schema, key)
        return self.load(step)

    def load(self, step: int) -> DataFrame:
        return self.spark.read.parquet(self.path(step))


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    Spark removes the files when the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.  Jobs of many
    steps use a ``StepStore``: a checkpointed table passes on what the
    optimizer derived about its columns, which piles up over steps.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
