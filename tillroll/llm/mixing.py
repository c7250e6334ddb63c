"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source gets a target number of words. The words are handed out in equal
blocks: a source, and within it each shard, holds as many blocks as it wins by
the highest quotients target / (2k - 1). Within a shard the documents lie in
seeded random order on a closed band of words, and the shard's blocks are read
from a seeded starting block onwards, round and round, so that a word is taken
at most ``most`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import WORD, documents, numbered
from tillroll.session import stored

WEIGHTS = (5, 2, 1)


def apportion(parties: DataFrame, group: list[str], keys: list[str], weight: str, seats: str) -> DataFrame:
    """Seats per party by the Sainte-Laguë method: ``group`` + ``keys`` + ``won`` (long).

    Within each group, ``seats`` (the same number in all its rows) go to the
    highest quotients weight / (2k - 1). Instead of one row per seat, each
    party starts with the seats it is sure to hold, which leaves at most one
    seat per party on average to be ranked. Ties go to the smaller keys.
    """
    own = Window.partitionBy(*group)
    x = parties.select(*group, *keys, F.col(weight).cast("double").alias("w"), F.col(seats).alias("seats"))
    x = x.withColumns({"m": F.count(F.lit(1)).over(own), "all": F.sum("w").over(own)})
    share = F.when(F.col("all") > 0, F.col("w") / F.col("all")).otherwise(0.0)
    x = x.withColumn("sure", F.floor(share * F.greatest(F.lit(0.0), F.col("seats") - F.col("m") / 2) + 0.5 - 1e-9))
    x = x.withColumn("sure", F.greatest(F.lit(0), "sure")).withColumn("left", F.col("seats") - F.sum("sure").over(own))
    x = x.withColumn("k", F.explode(F.sequence(F.lit(1), F.ceil(share * F.col("m")).cast("int") + 1)))
    quotient = F.col("w") / (2 * (F.col("sure") + F.col("k")) - 1)
    best = own.orderBy(quotient.desc(), *(F.col(k).asc_nulls_last() for k in keys), "k")
    won = (F.row_number().over(best) <= F.col("left")) & (F.col("w") > 0)
    return x.withColumn("more", won.cast("long")).groupBy(*group, *keys).agg((F.max("sure") + F.sum("more")).alias("won"))


def targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target``: each source's words by weight, none above ``most`` times its size.

    Sources in order of their names, null last, take the weights in turn. What
    a capped source can't take goes to the others by weight. With sources in
    order of cap / weight, those before some point are capped and the others
    share one level per unit of weight.
    """
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    x = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn - 1) % len(weights) + 1))
    x = x.withColumn("cap", F.col("source_size") * most)
    every = Window.partitionBy(F.lit(0))
    by_cap = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    x = x.withColumn("level", (F.sum("source_size").over(every) * share - before) / rest)
    level = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(every)
    return x.withColumn("target", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))).drop("cap", "level")


def _within(first: Column, end: Column) -> Column:
    """The document's words that lie from ``first`` to before ``end`` on its shard's band."""
    low = F.greatest(F.lit(0), first - F.col("start")).cast("long")
    return F.struct(low.alias("first"), (F.least("end", end) - F.col("start")).cast("long").alias("end"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block: int = 16,
    shards: int = 2048,
    seed: int = 7,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """Which words of each document the mix takes.

    Returns doc_id, source, size, source_size, target, copies, ranges and
    taken, and the columns ``beside``. The mix takes the whole document
    ``copies`` times and besides the words of each range, from number
    ``first`` (the document's first word is 0) to before ``end``; ``taken``
    counts them all. The mix holds ``share`` times all words, in blocks of
    ``block`` words. Null or blank
    texts have size 0 and take 0; a null source is a source of its own. Other
    columns are ignored. An empty table gives an empty result. The result
    depends on the rows and ``seed`` alone, not on their order or partitions.
    """
    at = F.xxhash64(F.lit(seed), "doc_id", "source")
    sized = stored(
        docs.select("doc_id", "source", *beside, F.xxhash64("text").alias("print"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumns({"at": at, "shard": F.pmod(F.xxhash64(at), F.lit(shards)).cast("int")})
    )
    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    aimed = targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, most)
    aimed = aimed.withColumns({"all": F.lit(0), "seats": F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("long")})
    won = apportion(aimed, ["all"], ["source"], "target", "seats").select("source", F.col("won").alias("seats"))
    aimed = aimed.drop("seats").alias("a").join(won.alias("w"), F.expr("a.source <=> w.source")).select("a.source", "source_size", "target", "seats")
    cells = cells.alias("c").join(aimed.alias("a"), F.expr("c.source <=> a.source"))
    cells = cells.select("c.source", "shard", "cell_size", "source_size", "target", "seats")
    quota = apportion(cells, ["source"], ["shard"], "cell_size", "seats")
    cells = cells.alias("c").join(quota.alias("q"), F.expr("c.source <=> q.source AND c.shard = q.shard"))
    cells = cells.select("c.source", "c.shard", "cell_size", "source_size", "target", "won")
    # A shard of few words can't use whole blocks. The source's other shards, in turn, take what it leaves.
    own = Window.partitionBy("source")
    cells = cells.withColumn("room", F.floor(F.col("cell_size") * most)).withColumn("words", F.least(F.col("won") * block, "room"))
    cells = cells.withColumns({"room": F.col("room") - F.col("words"), "left": F.round("target").cast("long") - F.sum("words").over(own)})
    earlier = F.coalesce(F.sum("room").over(own.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = cells.withColumn("words", F.col("words") + F.greatest(F.lit(0), F.least("room", F.col("left") - earlier)))

    band = Window.partitionBy("source", "shard").orderBy("at", "doc_id", "print").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("end", F.sum("size").over(band)).withColumn("start", F.col("end") - F.col("size"))
    x = placed.alias("d").join(cells.alias("c"), F.expr("d.source <=> c.source AND d.shard = c.shard"))
    x = x.select("doc_id", "d.source", *beside, "size", "source_size", "target", "start", "end", "cell_size", "words", "d.shard")
    length = F.greatest(F.col("cell_size"), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(length / block)) * block
    x = x.withColumns({"copies": F.floor(F.col("words") / length), "from": first, "to": first + F.col("words") % length})
    parts = F.array(_within(F.col("from"), F.least("to", length)), _within(F.lit(0), F.col("to") - length))
    x = x.withColumn("ranges", F.filter(parts, lambda r: r["end"] > r["first"]))
    ranged = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    taken = (F.col("copies") * F.col("size") + ranged).cast("long")
    return x.select("doc_id", "source", *beside, "size", "source_size", "target", "copies", "ranges", taken.alias("taken"))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: a row, with all columns of its document, for each text that it takes.

    A document taken more than once gives several rows, and one taken in part
    gives the text from the part's first word to before the next word after
    it. ``n_chars``, if there is one, is counted anew.
    """
    rows = numbered(docs)
    mix = mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), beside=("row",))
    found = rows.join(mix.where("taken > 0").select("row", "size", "copies", "ranges"), "row")
    text = F.col("doc.text")

    def cut(r: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
        part = F.array_join(F.slice(words, (r["first"] + 1).cast("int"), (r["end"] - r["first"]).cast("int")), "")
        return F.when(r["end"] - r["first"] == F.col("size"), text).otherwise(part)

    taken = F.concat(F.array_repeat(text, F.col("copies").cast("int")), F.transform("ranges", cut))
    found = found.select("doc", F.explode(taken).alias("taken"))
    own = {"text": F.col("taken")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.length("taken").cast(docs.schema["n_chars"].dataType)
    return found.select(*(own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes from each document of the table."""
    return mix_sources(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")
