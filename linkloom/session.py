"""Session helpers: where iteration state and resumable runs are stored."""

from __future__ import annotations

import hashlib
import pkgutil

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage by writing state there, so it must be a
    folder every executor can reach (HDFS, S3, a shared mount).  The caller
    owns the setting; this library never invents a local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, *parts: object) -> str:
    """A stable folder for one job run, keyed by the job name and its inputs.

    Re-running the same job on the same inputs lands in the same folder, which
    is what lets a stopped iteration resume from its last completed step.
    """
    key = hashlib.sha1("\x1f".join([job, *map(str, parts)]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/linkloom/{job}/{key}"


def _sources(folders, package: str):
    """Source texts of a package's modules, read without importing them, from folders or archives."""
    for module in pkgutil.iter_modules(folders, package):
        spec = module.module_finder.find_spec(module.name)
        yield spec.loader.get_source(module.name) or ""
        if spec.submodule_search_locations:
            yield from _sources(spec.submodule_search_locations, module.name + ".")


def _code_version() -> str:
    """Hash of this library's source, so stored steps of older code are never resumed."""
    import linkloom

    return hashlib.sha1("\0".join(_sources(linkloom.__path__, "linkloom.")).encode()).hexdigest()[:12]


CODE_VERSION = _code_version()


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Total size of the files under ``path`` and the modification times of the tables in it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "missing"
    size = fs.getContentSummary(p)
    parts = [f"{st.getPath().getName()}:{st.getModificationTime()}" for st in fs.listStatus(p)]
    parts.append(f"{size.getFileCount()}:{size.getLength()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:12]
