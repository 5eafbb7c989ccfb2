"""Samples of labelled documents to train classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, max_chars: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Text and 0/1 label of at most ``limit`` labelled documents, as ``text`` and ``label``.

    The sample depends on the ids alone, so reruns train the same model. Ids with both labels
    are left out, as are texts of over ``max_chars`` characters: the sample goes to the driver,
    and the two limits bound its size.
    """
    agreed = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("most"))
        .where("label = most").select("id", "label")
    )
    chosen = agreed.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return (
        texts.where(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "id")
        .groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
        .orderBy("id").select("text", F.col("label").cast("int").alias("label"))
    )


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls into one fold; a null id falls into none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def logistic_fit(features: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (labels - p) - ridge * w)
    return w
