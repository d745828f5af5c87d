"""Part co-purchase graphs derived from order lines.

Two parts are linked when they occur on two lines of the same order.  The
pair expansion happens per order, the natural bound of a basket; the keys
are made distinct per order first, so a part repeated on many lines of one
order does not multiply the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def copurchase_pairs(lineitem: DataFrame, line_filter: Column | None = None) -> DataFrame:
    """Distinct part pairs ``(src, dst)`` with ``src < dst`` bought in one order."""
    li = lineitem.select("l_orderkey", "l_partkey", "l_returnflag", "l_quantity")
    if line_filter is not None:
        li = li.filter(line_filter)
    parts = li.filter(F.col("l_partkey").isNotNull()).select(
        F.col("l_orderkey").alias("o"), F.col("l_partkey").alias("p")
    ).distinct()
    a, b = parts.alias("a"), parts.alias("b")
    return (
        a.join(b, (F.col("a.o") == F.col("b.o")) & (F.col("a.p") < F.col("b.p")))
        .select(F.col("a.p").alias("src"), F.col("b.p").alias("dst"))
        .distinct()
    )


def returned_bulk_filter(min_quantity: float = 30.0) -> Column:
    """Lines returned ('R') with at least ``min_quantity`` units."""
    return (F.col("l_returnflag") == "R") & (F.col("l_quantity") >= min_quantity)
