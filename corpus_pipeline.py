"""Prepare the documents of a folder for language-model training, stage by stage.

Bad documents go first, then near copies and documents that give test items
away; personal data in what is left is redacted, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_model
from shiprisk.llm.jobs import GOOD_SCORE, HELD_OUT, tokenizer_file
from shiprisk.session import new_run_dir
from shiprisk.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones finds good; held-out labels stay unseen."""
    labels = read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})")
    model = quality_model.train(read_table(spark, tables_dir, "documents"), labels)
    scored = quality_model.score_quality(docs, model, score_column="__score")
    return scored.where(F.col("__score") >= GOOD_SCORE).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids; the text is what the ids decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", None))
    encoded = byte_bpe.encode_texts(docs, ranks, decoded_column="text")  # in place of the text that went in
    return encoded.withColumn("text", F.col("text").cast("string")).select(*docs.columns, "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_untested),
    ("personal data", redact),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
