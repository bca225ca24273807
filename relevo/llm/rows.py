"""What tells the rows of a document table apart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.session import shared_dir


def row_key() -> Column:
    """A hash of id and text: rows that share an id but not a text, or that
    have no id, stay apart; copies of a row share it."""
    return F.xxhash64("doc_id", "text")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row whole in a struct ``doc``, with a number of its own in ``row``.
    Written once to the shared folder, so that copies of a row keep their
    numbers whenever the table is read."""
    shared_dir(docs.sparkSession)
    return docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
