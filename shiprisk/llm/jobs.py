"""Corpus jobs: each applies one operator to the whole corpus table of a folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Tokenizer files
come from ``tokenizer_dir``, or else from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm import (
    byte_bpe, decontamination, fill_in_middle, main_text, near_duplicates, personal_data, phrases, quality_model,
    quality_rules, secrets, token_counts, token_store, vector_search,
)
from shiprisk.llm.expressions import text_or_empty
from shiprisk.session import new_run_dir
from shiprisk.sources.tables import read_table

TOKEN_LIMIT = 1024  # tokens that a training example holds
GOOD_SCORE = 0.7
SAMPLE_ROWS = 2000  # documents that the order of the quality rules is based on
HELD_OUT = "crc32(coalesce(cast(doc_id as string), '')) % 4 = 2"


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def text_hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document, whether it fails the base rules, and the verdict of the whole cascade."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = quality_rules.measure(docs).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    # one file shows which rules pay first; a limit on the whole table would take rows from each of its parts
    some = spark.read.parquet(*docs.inputFiles()[:1]).select("text").limit(SAMPLE_ROWS) if docs.inputFiles() else docs
    known = quality_rules.MEASURED
    order = quality_rules.order_rules(quality_rules.measure(some), known=known)
    rejected_by = F.when(F.col("base_failed"), F.lit("base")).otherwise(
        quality_rules.first_rejection(order, quality_rules.from_text(text_or_empty("text"), known)))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", rejected_by.isNull().alias("kept"), rejected_by.alias("rejected_by"))


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, and hashes of its token ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training example."""
    definition = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(docs, definition).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def store_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                    folder: str | None = None) -> DataFrame:
    """Write the corpus as files of token ids, each document with an end id of 0, and read them back."""
    definition = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    folder = folder or new_run_dir(spark, "token-ids")
    token_store.write_token_ids(read_table(spark, tables_dir, "documents"), folder, definition)
    return token_store.read_token_ids(spark, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from a model fitted on labelled ones; a quarter is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = quality_model.train(docs, read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's set of shingles, and the smallest id among its near copies."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_shingles", "component_id")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: those written plainly by kind, and all with those in encoded parts."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [count_kind("plain_secrets", kind).alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, text_hash(joined_spans(F.col("plain_secrets"))).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: what strict patterns find by kind, and all with judged candidates."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [count_kind("strict_spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, text_hash(joined_spans(F.col("strict_spans"))).alias("base_sha256"),
                        joined_spans(F.col("personal_spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page, and its length."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edits and place; one row for each document and item."""
    found = decontamination.find_items(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                       read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of each document for filling in the middle, and hashes of the new text and of the one restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return fill_in_middle.fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", text_hash(F.col("output")).alias("output_sha256"),
        text_hash(restored).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.best_matches(vectors, vectors.where("vec_id % 50 = 0"))
