"""A training corpus in five stages, from the raw documents to token shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``. All but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks, split_items
from tillroll.llm.language_id import UNDETERMINED, default_vocabulary, identify, train
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.token_output import encode_documents
from tillroll.session import fresh_folder
from tillroll.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language among the labelled ones; texts without letters go.

    The score compares the labelled languages with each other, so it is low
    only for texts that fit several of them equally well. In a corpus without
    labels there is nothing to compare, and all texts with letters stay.
    """
    model = train(docs, default_vocabulary())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_leaks(docs, split_items(read_table(spark, sf_dir, "benchmark")))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the sources' target weights, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards of the documents, and each document's place in them."""
    return encode_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
