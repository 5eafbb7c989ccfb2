"""Turns raw documents into token ids for training: good ones only, one per group of near
copies, none with benchmark passages, and no personal data.

Each stage is a function of the session, the documents its predecessor kept and the folder of
the source tables. ``run`` writes every stage's result to the shared folder and goes on from
there, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import byte_pairs, contamination, labelled, near_copies, personal_data, quality
from hearth.llm.queries import vocabulary_path
from hearth.session import new_run_dir

# Least quality score of a document that stays.
LEAST_QUALITY = 0.7


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It is trained on the labelled ones
    among ``docs``, but for the quarter that is held out to measure it. If that leaves no label to
    learn from, nothing tells good from bad and all documents stay."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~labelled.in_fold("doc_id", 4, 2))
    model = quality.train_quality_model(docs, labels)
    if not model.n_examples:
        return docs
    return docs.where(quality.quality_score(model)(F.col("text")) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_copies.keep_one_per_group(docs, near_copies.near_copy_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return contamination.without_leaks(docs, contamination.leaked_items(docs, benchmark))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the kind of personal data in place of it; ``n_chars`` follows the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of each text, their number, and the text they decode to, as ``token_ids``,
    ``n_tokens`` and ``decoded``; columns of these names are replaced."""
    both = docs.withColumn("__tokens", byte_pairs.round_trip(vocabulary_path())(F.col("text")))
    ids = F.col("__tokens.token_ids")
    added = {"token_ids": ids, "n_tokens": F.size(ids).cast("bigint"), "decoded": F.col("__tokens.decoded")}
    return both.withColumns(added).drop("__tokens")


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
