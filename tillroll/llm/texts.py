"""Shared steps of the text operators: reading documents and running per-text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillroll.session import stored
from tillroll.sources.tables import read_table

#: Characters that do not separate words: everything but the space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows as column ``doc``, each with a number of its own as ``row``.

    Ids can be null or repeated; these numbers can't. The rows are stored, so
    that each keeps its number.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def fold(doc_id: Column, parts: int) -> Column:
    """The document's fold, 0 to parts - 1, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def map_texts(docs: DataFrame, work: Callable[[], Callable[[bytes], tuple]], columns: str) -> DataFrame:
    """``doc_id`` and, for each row, the values that the function made by ``work`` gives for its text.

    ``work`` runs once per task and returns the function of one text as UTF-8
    bytes; null counts as empty. ``columns`` names and types the values.
    """
    schema = StructType.fromDDL(f"doc_id long, {columns}")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = work()
        for batch in batches:
            made = [of(t.as_py() or b"") for t in batch.column("text")]
            values = list(zip(*made)) or [()] * (len(fields) - 1)
            arrays = [pa.array(v, f.type) for v, f in zip(values, list(fields)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema=fields)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def text_column(work: Callable[[], Callable[[bytes], object]], kind: str) -> Column:
    """A column of type ``kind`` with what the function made by ``work`` gives for the row's text.

    Unlike ``map_texts`` it keeps the other columns, so a filter on it moves no rows.
    """
    made = to_arrow_type(DataType.fromDDL(kind))

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = work()
        for batch in texts:
            yield pa.array([of(t.as_py() or b"") for t in batch], made)

    run.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)(F.col("text").cast("binary"))
