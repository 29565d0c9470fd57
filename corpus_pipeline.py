"""From raw documents to token ids, in five stages.

``run(spark, folder)`` reads ``documents.parquet`` and the tables beside it. Each
stage works on all documents that the one before it kept, and its result is
written to the folder that all executors share and read again, so that a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_rules
from tillroll.llm.scratch import materialise


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, learnt from the labelled ones among them."""
    return quality_rules.keep_good(docs, quality_rules.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand in many documents."""
    return line_dedup.drop_shared_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share four fifths of their shingles or more."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left: doc_id, n_tokens, ids, and a digest of the text that the ids decode to."""
    encoded = byte_bpe.encode_texts(docs)
    return (byte_bpe.decode_ids(encoded.withColumn("kept_ids", F.col("ids")))
            .select("doc_id", F.size("kept_ids").cast("long").alias("n_tokens"), F.col("kept_ids").alias("ids"),
                    F.sha2("decoded", 256).alias("text_sha256")))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents in a folder of tables that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
