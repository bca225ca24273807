"""Removal of runs of lines that occurred before.

Every three consecutive lines of a document make a window.  Windows with equal
lines anywhere in the corpus form a group; its first occurrence, by doc_id and
position, stays, and the lines of all later ones are removed.  Rows that share an
id are told apart by number, so of repeated rows only one keeps its lines.
Windows overlap, so the covered positions are merged into stretches before they
are cut.

A document of one or two lines is a single window, equal only to documents of
the same lines; it counts as ending with the last line and beginning before the
first.  Windows of blank lines don't count.  Everything runs on column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relevo.llm.rows import numbered

SIZE = 3
#: Space, tab, newline, vertical tab, form feed and carriage return.
BLANK = " \t\n\x0b\x0c\r"


def _windows(rows: DataFrame) -> DataFrame:
    """(row, doc_id, at, key, check) of each window; key and check are two
    hashes of the same lines, equal only together."""
    lines = F.split("doc.text", "\n")
    split = rows.where("doc.text is not null").select("row", "doc.doc_id", lines.alias("lines"), F.size(lines).alias("n_lines"))
    shifted = [F.col("lines") if k == 0 else F.slice("lines", k + 1, F.size("lines")) for k in range(SIZE)]
    names = [f"line{k}" for k in range(SIZE)]
    zipped = F.arrays_zip(*[column.alias(name) for column, name in zip(shifted, names)])
    placed = split.select("row", "doc_id", "n_lines", F.posexplode(zipped).alias("at", "lines"))
    each = [F.col(f"lines.{name}") for name in names]
    spare = F.col("n_lines") - SIZE  # below 0 in a short document
    inside = (F.col("at") <= F.greatest(spare, F.lit(0))) & (F.trim(F.concat_ws("", *each), F.lit(BLANK)) != "")
    counted = [*each, F.least("n_lines", F.lit(SIZE))]  # a hash skips the lines that a short document lacks
    key, check = F.xxhash64(*counted), F.xxhash64(F.lit(1), *reversed(counted))
    return placed.where(inside).select(
        "row", "doc_id", F.least("at", spare).alias("at"), key.alias("key"), check.alias("check")
    )


def repeated_stretches(rows: DataFrame) -> DataFrame:
    """(row, stretches): the lines to remove from each numbered row that has any,
    as a sorted array of (begin, end), counted from 0, both included."""
    windows = _windows(rows)
    place = F.struct("doc_id", "row", "at")
    groups = windows.groupBy("key", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = windows.join(groups.where("first != last"), ["key", "check"]).where(~place.eqNullSafe(F.col("first")))
    in_order = Window.partitionBy("row").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(in_order) > SIZE, F.lit(True)).cast("int")
    return (
        later.select("row", "at", apart.alias("apart"))
        .select("row", "at", F.sum("apart").over(in_order).alias("stretch"))
        .groupBy("row", "stretch")
        .agg(F.greatest(F.min("at"), F.lit(0)).alias("begin"), (F.max("at") + SIZE - 1).alias("end"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("stretches"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with all their columns and the text that is left, plus
    n_lines and n_removed in a struct ``line_counts``.  A null text stays null."""
    rows = numbered(docs)
    joined = rows.join(repeated_stretches(rows), "row", "left").withColumn("lines", F.split("doc.text", "\n"))
    ends = F.concat(F.array(F.lit(-1)), F.col("stretches.end"))
    begins = F.concat(F.col("stretches.begin"), F.array(F.size("lines")))
    kept = F.transform(
        F.arrays_zip(ends.alias("end"), begins.alias("begin")),
        lambda gap: F.slice(F.col("lines"), gap["end"] + 2, gap["begin"] - gap["end"] - 1),
    )
    removed = F.aggregate("stretches", F.lit(0), lambda n, s: n + s["end"] - s["begin"] + 1)
    left = F.when(F.col("stretches").isNull(), F.col("doc.text")).otherwise(F.concat_ws("\n", F.flatten(kept)))
    counts = F.struct(
        F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
    )
    columns = [left.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return joined.select(*columns, counts.alias("line_counts"))
