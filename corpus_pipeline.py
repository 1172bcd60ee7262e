"""From raw documents to packed training sequences: filtered, linked copies removed, benchmark passages cut out.

Each stage takes (spark, docs, data_dir) and works on all documents its predecessor kept. All stages but
the last return the columns of documents; the last one returns where each piece lies in the sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from haneul.llm import stages
from haneul.session import checkpoint_dir
from haneul.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.cut_benchmark_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written and read again by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
