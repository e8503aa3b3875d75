"""Bounded samples of labelled documents, and the calibration that classifiers share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into one fixed part of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[pd.DataFrame, float]:
    """Whole texts of at most ``rows_per_class`` documents with label 1 and as many with 0.

    Rows are chosen by a hash of their id. Also returns the share of label 1 among all
    labelled rows. The sample's size is fixed by the argument, not by the data.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    shares = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = labels.where("label = 1").orderBy(*order).limit(rows_per_class).unionAll(
        labels.where("label = 0").orderBy(*order).limit(rows_per_class)
    )
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    return rows, shares.get(1, 0) / max(1, sum(shares.values()))


def calibrate(values: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept that turn a value into the log-odds of label 1.

    ``share`` is how common label 1 is outside the sample. Fitted with Newton's
    method; a small penalty keeps the slope finite for separable data.
    """
    if len(values) == 0:
        return 0.0, 0.0
    present = max(labels.mean(), 1e-3)
    share = min(max(share, 1e-3), 1 - 1e-3)
    weights = np.where(labels == 1, share / present, (1 - share) / max(1 - present, 1e-3))
    scale = values.std() + 1e-9
    x = np.stack([(values - values.mean()) / scale, np.ones(len(values))], axis=1)
    fitted = np.zeros(2)
    ridge = np.array([1e-2, 1e-4]) * len(values)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        gradient = x.T @ (weights * (p - labels)) + ridge * fitted
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        fitted -= np.linalg.solve(curvature, gradient)
    slope = fitted[0] / scale
    return float(slope), float(fitted[1] - slope * values.mean())


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
