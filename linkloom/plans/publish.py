"""Jobs that leave their result behind as a table."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.steps import StepStore
from linkloom.session import CODE_VERSION, input_fingerprint, run_folder

Job = Callable[..., DataFrame]


def publishes(*partition_by: str) -> Callable[[Job], Job]:
    """Make a job ``(spark, base, ...)`` write its result as Parquet and return the written table.

    The caller names the folder with ``out``; it is replaced as a whole, so a
    job run again leaves every row once.  Without ``out`` the table goes under
    the checkpoint folder, keyed by job, parameters, input and code, and a job
    that already completed there is not run again.  The table is partitioned
    by the columns ``partition_by``, which come first in the result.
    """

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, base: str, *args, out: str | None = None, **options) -> DataFrame:
            if out is None:
                key = (base, input_fingerprint(spark, base), CODE_VERSION, args, sorted(options.items()))
                store = StepStore(spark, run_folder(spark, job.__name__, *key))
                if store.committed(0):
                    table = store.load(0)
                else:
                    table = store.save(0, job(spark, base, *args, **options), *partition_by)
            else:
                job(spark, base, *args, **options).write.parquet(out, mode="overwrite", partitionBy=list(partition_by) or None)
                table = spark.read.parquet(out)
            return table.select(*partition_by, *(c for c in table.columns if c not in partition_by))

        return run

    return decorate
