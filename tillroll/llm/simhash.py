"""Near-duplicate groups by SimHash with deletion-variant signatures.

Fingerprints of 64 bits that differ in at most two are cut into two segments
of 32: one segment then differs in at most one bit. Each segment is indexed
once per bit with that bit blanked out, so close fingerprints share an entry;
equal entries are joined and the whole fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.graphs import components
from tillroll.llm.texts import documents, map_texts, numbered
from tillroll.session import stored


def fingerprinter(shingle: int = 3, seed: int = 42) -> Callable[[], Callable[[bytes], tuple]]:
    """SimHash of one text over its shingles of ``shingle`` lower-cased words, as a signed 64-bit number."""

    def of(text: bytes) -> tuple:
        words = text.lower().split()
        if not words:
            return (0,)
        if len(words) < shingle:
            words, count = [b" ".join(words)], 1
            parts = iter(words)
        else:
            count = len(words) - shingle + 1
            parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(seed)), dtype="<u8", count=count)
        ones = np.zeros(64, dtype=np.int64)
        for at in range(0, count, 1 << 16):
            ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return (int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0]),)

    return lambda: of


def close_pairs(prints: DataFrame, listed: int = 16) -> DataFrame:
    """Links between distinct fingerprints (column ``f``) that differ in at most two bits.

    Every close pair is linked, directly or through others as close. Entries
    of up to ``listed`` fingerprints give all their pairs for comparison. In
    fuller ones that would grow with the square, so their fingerprints are
    linked by their one-bit neighbours instead: two fingerprints differ in at
    most two bits exactly if some number is within one bit of both.
    """
    halves = [F.shiftrightunsigned("f", 32), F.col("f").bitwiseAND(F.lit(0xFFFFFFFF))]
    entries = [half.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit))).bitwiseOR(F.lit((s * 32 + bit) << 32)) for s, half in enumerate(halves) for bit in range(32)]
    entry = Window.partitionBy("entry")
    index = prints.select("f", F.explode(F.array(*entries)).alias("entry")).withColumn("n", F.count("*").over(entry)).where("n > 1")
    index = stored(index)
    after = entry.orderBy("f").rowsBetween(1, listed - 1)
    pairs = index.where(F.col("n") <= listed).withColumn("later", F.collect_list("f").over(after)).select("f", F.explode("later").alias("g"))
    pairs = pairs.where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= 2)
    crowded = index.where(F.col("n") > listed).select("f").distinct()
    near = F.array(F.col("f"), *(F.col("f").bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(64)))
    near = crowded.select("f", F.explode(near).alias("between"))
    least = near.groupBy("between").agg(F.min("f").alias("g"), F.max("f").alias("h")).where("g <> h").select("between", "g")
    return pairs.unionAll(near.join(least, "between").select("f", "g")).where("f <> g").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id for every document.

    Documents whose fingerprints differ in at most two bits are linked, and
    component_id is the smallest doc_id that a document reaches over such
    links. Texts without words, null ones included, have fingerprint 0 and
    are linked like any other.
    """
    prints = stored(map_texts(docs, fingerprinter(shingle), "f long"))
    first = prints.groupBy("f").agg(F.min("doc_id").alias("first"))
    first = stored(first)
    roots = first.join(components(close_pairs(first.select("f"))).withColumnRenamed("node", "f"), "f", "left")
    roots = roots.select("f", "first", F.coalesce("root", "f").alias("root"))
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    found = roots.join(least, "root").select("f", "component_id")
    return prints.join(found, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Exactly one row of each group stays, also where ids are null, which come
    last, or repeated.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle)
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc.text"), "row").alias("place")
    placed = rows.select("row", order).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    kept = placed.groupBy("component_id").agg(F.min("place").alias("least")).select("least.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints, as 16 hex digits, and near-duplicate groups of all documents."""
    found = near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
