"""GEXF 1.2 export of a graph as distributed text lines.

The document is produced as rows ``(section, text)`` - header, one line
per node, middle, one line per edge, trailer - so it is never assembled in
one place.  :func:`write_gexf` writes it as a folder of text part files
whose name order is document order (range partitioning on the section and
the element's own key keeps the parts balanced even for a huge edge list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header, middle and trailer lines of a directed static GEXF 1.2 graph.
HEAD = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
]
MID = ["    </nodes>", "    <edges>"]
TAIL = ["    </edges>", "  </graph>", "</gexf>"]

# XML entities for the five special characters, '&' first.
_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")]


def xml_escape(col) -> F.Column:
    c = col
    for ch, ent in _ENTITIES:
        c = F.replace(c, F.lit(ch), F.lit(ent))
    return c


def gexf_lines(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(section, text, _ord, _key)`` rows; ``vertices`` has ``node_id, label``, edges ``src, dst``."""
    spark = vertices.sparkSession

    def fixed(lines: list[str], section: str, ord_: int) -> DataFrame:
        rows = [(section, t, ord_, i) for i, t in enumerate(lines)]
        return spark.createDataFrame(rows, "section string, text string, _ord int, _key bigint")

    nodes = vertices.select(
        F.lit("node").alias("section"),
        F.format_string(
            '      <node id="%s" label="%s" />',
            F.col("node_id").cast("string"),
            xml_escape(F.coalesce(F.col("label"), F.lit(""))),
        ).alias("text"),
        F.lit(1).alias("_ord"),
        F.col("node_id").alias("_key"),
    )
    key = F.col("line_id") if "line_id" in edges.columns else F.xxhash64("src", "dst")
    es = edges.select(
        F.lit("edge").alias("section"),
        F.format_string(
            '      <edge source="%s" target="%s" label="1" />',
            F.col("src").cast("string"),
            F.col("dst").cast("string"),
        ).alias("text"),
        F.lit(3).alias("_ord"),
        key.alias("_key"),
    )
    return (
        fixed(HEAD, "head", 0)
        .unionByName(nodes)
        .unionByName(fixed(MID, "mid", 2))
        .unionByName(es)
        .unionByName(fixed(TAIL, "tail", 4))
    )


def write_gexf(lines: DataFrame, path: str) -> None:
    """Write the document as text part files in document order."""
    (
        lines.repartitionByRange("_ord", "_key")
        .sortWithinPartitions("_ord", "_key")
        .select("text")
        .write.mode("overwrite")
        .text(path)
    )
