"""The training-data operators with production settings, each over a whole table of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.llm import decontamination, exact_copies, jaccard, main_text, packing, quality, token_store, tokens, toxicity, whitening
from haneul.session import checkpoint_dir
from haneul.sources.tables import read_table


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return tokens.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each ended by id 1, packed into sequences of at most 4096 tokens: one row for each piece."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those of more than 1024 tokens."""
    return tokens.token_counts(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), limit=1024)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to a token store and reads back where each one lies and a checksum of its ids."""
    path = f"{checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    found = token_store.read_token_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (found.join(token_store.shard_starts(spark, path), "shard")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def held_out(doc_id) -> Column:
    """True for the third of all documents whose labels no classifier sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; those of 0.7 and more are predicted toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("hits.item_id"))
    hit = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    return found.select("doc_id", "n_words", F.size(F.array_distinct(hit)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences, directly or through others."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"), n=3, over=90, under=100)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text, and a digest of the text in lower case."""
    found = exact_copies.exact_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.sha2(exact_copies.folded("text"), 256).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=4)
