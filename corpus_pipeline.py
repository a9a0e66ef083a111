"""Prepares a corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a table that is written before the
next stage reads it. All but the last return documents as they came: doc_id, text,
lang, source and n_chars. Null texts count as empty ones; they pass every filter.

1. toxicity drops documents that a classifier trained on the folder's labels rejects.
2. near_duplicates keeps one document of each class of 80 % similar 5-word shingle sets.
3. personal_data replaces personal data and the words that reveal it.
4. mixing takes documents so that sources reach their target shares; a document taken
   twice appears twice.
5. tokens encodes the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import byte_bpe, jaccard_join, mixing, personal_data, toxicity
from snapmart.llm.stored import stored, with_row_ids
from snapmart.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5."""
    model = toxicity.trained_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs.select(*COLUMNS), model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class, and all without words. Of a repeated row one stays."""
    docs = with_row_ids(docs.select(*COLUMNS), "rows-to-compare")
    classes = jaccard_join.similarity_classes(docs.withColumn("doc_id", F.col("row_id")))
    members = classes.select(F.col("doc_id").alias("row_id"), "component_id").join(docs.select("row_id", "doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row_id")
    return docs.join(kept, "row_id", "left_semi").select(*COLUMNS)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    return personal_data.without_personal_data(docs, keep=("lang", "source")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    docs = with_row_ids(docs.select(*COLUMNS), "rows-to-mix")
    times = stored(mixing.mixed_documents(docs, keep=("row_id",)).where("times > 0").select("row_id", "times"), "mix")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))
    # times has a row for most documents. Its files are small for that, so Spark would send it through the driver.
    return docs.join(times.hint("merge"), "row_id").withColumn("copy", copies).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encoded_documents(docs, ranks, decoded=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace('_', '-')}")
    return docs
