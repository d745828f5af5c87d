"""Parsing of edge-list text lines into typed directed edges.

A line is *skipped* when, after trimming space, tab and CR, it is empty or a
``#`` comment.  Otherwise it is split on runs of white space and is *valid*
when its first two fields are optionally signed ASCII decimal integers that
fit a signed 64-bit value; further fields are ignored.  Anything else is
*rejected* with the first reason that applies:

* ``too_few_fields`` - fewer than two fields;
* ``bad_number``     - field one or two is not ``[+-]?[0-9]+``;
* ``out_of_range``   - such a field does not fit a signed 64-bit integer.

Every rule is an anchored pattern over the whole line, so valid lines are
recognised in one pass and only they have their numbers taken out.  All of it
is a narrow projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SKIPPED = r"^[ \t\r]*(?:#|\z)"
_ONE_FIELD = r"^[ \t\r]*[^ \t\r]+[ \t\r]*\z"
_TWO_NUMBERS = r"(?s)^[ \t\r]*({0})[ \t\r]+({0})(?:[ \t\r].*)?\z"
_EDGE = _TWO_NUMBERS.format("[+-]?[0-9]+")
#: Numbers of up to 18 digits fit 64 bits whatever they are.
_SHORT_EDGE = _TWO_NUMBERS.format("[+-]?0*[0-9]{1,18}")


def _number(field: int) -> Column:
    return F.regexp_extract("line", _EDGE, field).try_cast("bigint")


def _is_edge() -> Column:
    return F.col("line").rlike(_SHORT_EDGE) | (F.col("line").rlike(_EDGE) & _number(1).isNotNull() & _number(2).isNotNull())


def _status() -> Column:
    return (
        F.when(F.col("line").rlike(_SKIPPED), F.lit("skipped")).when(_is_edge(), F.lit("valid")).otherwise(F.lit("rejected"))
    )


def _reason() -> Column:
    return (
        F.when(F.col("line").rlike(_ONE_FIELD), F.lit("too_few_fields"))
        .when(~F.col("line").rlike(_EDGE), F.lit("bad_number"))
        .otherwise(F.lit("out_of_range"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (skipped/valid/rejected), ``reason``, ``src`` and ``dst``.

    ``lines`` needs a string column ``line``; all other columns pass through.
    """
    valid = F.col("status") == "valid"
    return lines.select("*", _status().alias("status")).select(
        "*",
        F.when(F.col("status") == "rejected", _reason()).alias("reason"),
        F.when(valid, _number(1)).alias("src"),
        F.when(valid, _number(2)).alias("dst"),
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Valid lines as edges ``(line_id, dataset, src, dst, attr)``; repeats kept."""
    return lines.filter(_is_edge()).select(
        "line_id", "dataset", _number(1).alias("src"), _number(2).alias("dst"), F.lit(1).alias("attr")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their raw text and the first failing reason."""
    return lines.filter(_status() == "rejected").select(
        "line_id", "dataset", "file", "line_no", "line", _reason().alias("reason")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per dataset: total, skipped, valid (edges) and rejected line counts."""
    return lines.select("dataset", _status().alias("status")).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("status") == "skipped").alias("skipped_lines"),
        F.count_if(F.col("status") == "valid").alias("edges"),
        F.count_if(F.col("status") == "rejected").alias("rejected_lines"),
    )


def graph_edges(lines: DataFrame, dataset: str) -> DataFrame:
    """Parsed edges ``(line_id, src, dst)`` of one graph.

    The dataset filter is applied to the raw lines first, so it reaches the
    Parquet scan as a pushed filter.
    """
    return parse_edges(lines.filter(F.col("dataset") == dataset)).select("line_id", "src", "dst")
