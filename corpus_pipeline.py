"""Clean, deduplicate and pack a table of documents in successive stages.

Each stage reads what its predecessor kept, from Parquet. All but the last
return the columns of ``documents``; the last one returns the places of all
pieces in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import minhash, packing, passages, quality, toxicity
from scriptorium.session import materialize, run_dir, spread
from scriptorium.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst window has a toxicity score below 0.3. Empty texts are scored like others.

    Without any label to learn from, all documents stay.
    """
    docs = spread(docs)
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.score(docs, model).where("score < 0.3").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more. Empty texts are scored like others."""
    docs = spread(docs)
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return quality.score(docs, model).where("score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Documents without words or without a doc_id stay. Rows that repeat both doc_id and text
    count as one; different texts of one doc_id are documents of their own.
    """
    docs = spread(docs).withColumn("place", F.col("doc_id"))
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        different = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text")
        # Places tell the rows apart and keep the order of doc_id.
        docs = materialize(docs.where("doc_id is null").unionByName(different.withColumn("place", F.monotonically_increasing_id())))
    copies = minhash.near_duplicates(docs.select(F.col("place").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("place"))
    return docs.join(copies, "place", "left_anti").drop("place")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without passages of 20 words that also start earlier. ``n_chars`` follows the text."""
    cut = passages.remove_passages(spread(docs))
    changed = cut.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.when(F.col("removed") > 0, F.length("kept_text")).otherwise(F.col("n_chars")).cast("long"))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 ids."""
    return packing.pack(spread(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a Parquet table in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
