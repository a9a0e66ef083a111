"""The operators applied to whole tables; each query takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import byte_bpe, chat_format, decontamination, exact_topk, filter_audit, host_trust, jaccard_join, mixing, personal_data, resharding, source_divergence, toxicity, vector_search
from snapmart.llm.stored import new_path, stored, with_row_ids
from snapmart.sources.tables import read_table


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that chains of 80 % similar 5-word shingle sets connect."""
    return jaccard_join.similarity_classes(read_table(spark, root, "documents"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages a crawl may keep, by url rules and by links between hosts."""
    return host_trust.judged_pages(read_table(spark, root, "pages"))


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations as chat-formatted texts, without those that a longer one continues."""
    return chat_format.rendered_conversations(read_table(spark, root, "conversations"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.personal_spans(read_table(spark, root, "documents"))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(personal_data.PATTERNS)
    ]
    base = F.sha2(personal_data.span_list(F.col("spans")), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), personal_data.span_list(F.col("spans"), F.col("terms")).alias("spans"))


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.digests(read_table(spark, root, "documents"), ranks)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.trained_model(documents.where(~held_out), labels.where(~held_out))
    scored = toxicity.scored_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    mixed = mixing.mixed_documents(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def reshard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Moves all documents from 32 shards to 40 shards of nearly equal bytes, and lists what the new shards' files hold.

    The old shards hold the parts in which the table is read, dealt in turn.
    """
    old = (F.spark_partition_id() % 32).cast("long")
    documents = with_row_ids(read_table(spark, root, "documents").withColumn("old_shard", old), "old-shards", by=("old_shard",))
    placed = stored(resharding.resharded(documents, 32, 40, keep=("row_id",)), "slots")
    moved = resharding.rewrite_affected(documents, placed, new_path(spark, "new-shards"))
    listed = moved.select(
        "row_id", "doc_id", resharding.document_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "old_shard"
    )
    return resharding.with_slots(listed, placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20)


def exact_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Exactly the 5 vectors with the greatest integer inner product for every fiftieth one."""
    vectors = exact_topk.integer_vectors(read_table(spark, root, "embeddings"))
    return exact_topk.exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in every order and step."""
    return filter_audit.document_filter_steps(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which."""
    found = decontamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of the sources of each language differ, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))
