"""The corpus operators applied to whole tables, one function of (spark, source_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    alignment, byte_pairs, contamination, labelled, lexical_search, licences, main_text, near_copies, near_vectors,
    personal_data, quality, toxicity, url_filter, warc,
)
from hearth.session import new_run_dir

# Files in the folder that the environment variable TOKENIZER_DIR names: a vocabulary, and the two
# tokenizers that are aligned.
VOCABULARY = "byte_bpe_50k.tiktoken"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, source_dir, "documents"), labelled.in_fold("doc_id", 4, 2)
    model = quality.train_quality_model(docs, _table(spark, source_dir, "labels").where(~held_out))
    score = quality.quality_score(model)(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokens = byte_pairs.round_trip(vocabulary_path())(F.col("text"))
    ids = F.col("tokens.token_ids")
    return _table(spark, source_dir, "documents").select("doc_id", tokens.alias("tokens")).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"), byte_pairs.ids_digest(ids).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, source_dir, "documents"), labelled.in_fold("doc_id", 5, 0)
    model = toxicity.train_toxicity_model(docs, _table(spark, source_dir, "labels").where(~held_out))
    score = toxicity.toxicity_score(model)(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copies.near_copy_groups(_table(spark, source_dir, "documents"))


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    text = main_text.main_text_extractor()(F.col("html"))
    return _table(spark, source_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


# Host and path rules of the crawl.
CRAWL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), CRAWL_RULES)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and all spans."""
    found = personal_data.personal_data(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind.name) for kind in personal_data.BASE_KINDS),
        F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licences.scan_licences(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_words", licences.total(F.col("places")).alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.last").alias("last_word"),
        licences.joined_labels(F.col("places.label")).alias("base_labels"),
        licences.joined_labels(F.col("places.label"), F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return contamination.leaked_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def embedding_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_vectors.near_vector_groups(_table(spark, source_dir, "embeddings"))


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with a digest of the groups."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    aligned = alignment.aligned_documents(_table(spark, source_dir, "documents"), *paths, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives, as the archives give them back."""
    archives = warc.write_archives(_table(spark, source_dir, "pages"), new_run_dir(spark, "warc"))
    return warc.read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
