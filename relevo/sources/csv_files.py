"""CSV files with a header: labelled and unlabelled pairs, descriptions and attributes.

Fields may be quoted, inner quotes are doubled and a quoted field may hold line
breaks.  A backslash or '#' has no meaning of its own, and white space counts.  A
record with too many or too few fields, or with a value of another type in a column
that is read, stops the job.  Where records end in "\\r\\n", the same inside quotes is
read as "\\n"; where they end in "\\n", it stays.  Quoted line breaks mean that a file
can't be cut, so one task reads a whole file: keep large tables in several.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.sources.tables import JUDGED_PAIRS, PRODUCT_ATTRIBUTES, PRODUCT_DESCRIPTIONS, UNJUDGED_PAIRS

#: Text fields that stand for a missing value, besides empty ones.
NULL_WORDS = ("NA", "N/A", "NULL", "NaN", "nan")

#: Columns and encoding of each kind of file.
SOURCES = {
    "train": (JUDGED_PAIRS, "ISO-8859-1"),
    "test": (UNJUDGED_PAIRS, "ISO-8859-1"),
    "descriptions": (PRODUCT_DESCRIPTIONS, "UTF-8"),
    "attributes": (PRODUCT_ATTRIBUTES, "UTF-8"),
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8", null_words: tuple = NULL_WORDS
) -> DataFrame:
    """The records of a CSV file or folder with exactly the columns of ``schema``."""
    records = spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, encoding=encoding, multiLine=True, quote='"', escape='"',
        nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
    )
    missing = lambda name: F.col(name).isin("", *null_words)
    return records.withColumns(
        {f.name: F.when(~missing(f.name), F.col(f.name)) for f in schema if isinstance(f.dataType, T.StringType)}
    )


def read_sources(spark: SparkSession, paths: dict[str, str], null_words: tuple = NULL_WORDS) -> DataFrame:
    """All records of the files in ``paths`` (kind of SOURCES: path) in one table,
    with the kind in ``source`` and null where a file lacks a column."""
    columns = {f.name: f.dataType for schema, _ in SOURCES.values() for f in schema}
    parts = []
    for source, path in paths.items():
        schema, encoding = SOURCES[source]
        records = read_csv(spark, path, schema, encoding, null_words)
        cells = [F.col(c) if c in schema.names else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        parts.append(records.select(F.lit(source).alias("source"), *cells))
    return reduce(DataFrame.unionByName, parts)
