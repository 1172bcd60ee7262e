"""The stages of the corpus pipeline. Each takes (spark, docs, data_dir) and returns documents, the last one packed pieces.

Decisions are joined back by a hash of the row, not by doc_id. So documents without an id, or with that of another one, are judged by their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haneul.llm import decontamination, jaccard, packing, quality, queries, toxicity
from haneul.operators.joins import broadcast_if_small
from haneul.sources.tables import read_table


def _few_texts_at_once(spark: SparkSession) -> None:
    """From now on the session hands Python workers 1000 rows at a time, so that batches of long texts fit in their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _row() -> Column:
    """A number for a document's id, text, language and source. Rows that agree in all four share it."""
    told = [F.col(c) for c in ("doc_id", "text", "lang", "source")]
    return F.xxhash64(*told, *[c.isNull() for c in told])


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row as its doc_id."""
    return docs.withColumn("doc_id", _row())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row is not among the numbers in ``rejected`` (doc_id)."""
    rejected = broadcast_if_small(rejected.select(F.col("doc_id").alias("rejected")), 2_000_000)
    return docs.join(rejected, _row() == F.col("rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier scores 0.7 or more."""
    _few_texts_at_once(spark)
    labels = read_table(spark, data_dir, "labels").where(~queries.held_out(F.col("doc_id")))
    scores = toxicity.score_toxicity(_numbered(docs), toxicity.train_toxicity(docs, labels))
    return _without(docs, scores.where("score >= 0.7").checkpoint())


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return _without(docs, quality.quality_verdicts(_numbered(docs)).where("kept is null or not kept").select("doc_id").checkpoint())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group linked by five-word sequences at a similarity of 0.8 or more, and one of rows that repeat entirely."""
    _few_texts_at_once(spark)
    numbered = _numbered(docs)
    groups = jaccard.similar_documents(numbered, n=5, over=80, under=100)
    kept = _without(docs, groups.where("component_id <> doc_id").select("doc_id").checkpoint())
    repeated = numbered.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text", "lang", "source"]) if repeated else kept


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts every passage shared with a benchmark item out of the documents; the rest of each text stays as it is."""
    _few_texts_at_once(spark)
    hits = decontamination.benchmark_hits(_numbered(docs), read_table(spark, data_dir, "benchmark"))
    cut = decontamination.cut_hits(docs, hits, row=_row())
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("was_cut"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 4096 tokens: one row for each piece."""
    _few_texts_at_once(spark)
    pieces = packing.cut_documents(docs, queries.tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)
