"""Corpus pipeline: from raw documents to the mix a language model is trained on.

Each stage takes (spark, docs, folder of the tables) and returns documents. ``run`` writes each stage's result to the
shared checkpoint folder and reads it back for the next, so a lost executor
never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import without_leaks
from tillroll.llm.mixing import mixed_texts
from tillroll.llm.repeats import without_repeats
from tillroll.llm.simhash import without_near_duplicates
from tillroll.llm.texts import documents
from tillroll.llm.toxicity import without_toxic
from tillroll.session import stored
from tillroll.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes documents with offending sentences."""
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages out of texts that occur earlier in the corpus."""
    return without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The texts of the training mix, each as often as the mix takes it."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the folder's documents after all stages."""
    docs = documents(spark, root)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
