"""Text quality by compression.

Two raw-content zstandard dictionaries hold snippets of good and of bad texts.
How much smaller the good one makes a text, by byte of text, is turned into a
probability by isotonic regression on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bundleforge.llm.batches import by_bytes
from bundleforge.llm.dictionaries import DictionaryCompressor, class_snippets, text_hash, text_snippets
from bundleforge.session import materialize, ship_package

SETTINGS = {"min_match": 6, "table_log": 15, "slice_bytes": 4096}


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the points of the curve from size differences to probabilities."""

    good: bytes
    bad: bytes
    differences: tuple[float, ...] = (-1.0, 1.0)
    probabilities: tuple[float, ...] = (0.0, 1.0)


def size_differences(docs: DataFrame, model: QualityModel, id_col: str, text_col: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """``id_col``, ``difference``: (size with the bad dictionary - size with the good
    one) / bytes of text, 0 for an empty or null text, and its probability as ``score``."""
    ship_package(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = DictionaryCompressor({"good": model.good, "bad": model.bad}, **SETTINGS)
        for batch in by_bytes(batches, "text", batch_bytes):
            found = []
            for text in batch.column("text").to_numpy(zero_copy_only=False):
                data = (text or "").encode("utf-8", "replace")
                good, bad = compressor.sizes(data)
                found.append((bad - good) / max(1, len(data)))
            scores = np.interp(found, model.differences, model.probabilities)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64()), pa.array(scores, pa.float64())],
                                             ["id", "difference", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], StructField("difference", DoubleType()), StructField("score", DoubleType())])
    return rows.mapInArrow(compare, schema).withColumnRenamed("id", id_col)


def fit_curve(x: np.ndarray, y: np.ndarray, groups: int = 50) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """A curve that never falls, from values ``x`` to the share of ``y`` = 1 near them.

    Isotonic regression over up to ``groups`` groups of equal size, at least 20 each; neighbours that
    would make the curve fall are merged.  Points of equal height keep a
    slight slope, so that different values keep their order."""
    order = np.argsort(x, kind="stable")
    merged: list[list[float]] = []  # share, rows, middle
    for part in np.array_split(order, max(1, min(groups, len(x) // 20))):
        merged.append([(y[part].sum() + y.mean()) / (len(part) + 1), len(part), float(np.median(x[part]))])
        while len(merged) > 1 and merged[-2][0] >= merged[-1][0]:
            (p, n, u), (q, m, v) = merged[-2:]
            merged[-2:] = [[(p * n + q * m) / (n + m), n + m, (u * n + v * m) / (n + m)]]
    shares, _, middles = zip(*merged, strict=True)
    edge = float(x.max() - x.min()) + 1e-9
    return (middles[0] - edge, *middles, middles[-1] + edge), (0.0, *shares, 1.0)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  snippets: int = 82, chars: int = 400, calibration_rows: int = 4000) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` calls 1 (good) or 0 (bad).

    The dictionaries hold at most ``snippets`` snippets of ``chars`` characters
    each; the curve is fitted on up to ``calibration_rows`` different texts that the
    dictionaries don't hold, unless half of the texts lack a class.  Rows
    without label or text are left out.  Only ids, hashes and snippets meet the
    labels, not whole texts.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).alias("class"))
    rows = materialize(text_snippets(docs, text_col, chars, id_col).join(known, id_col))
    half = 1 << 39  # of the hashes: the dictionaries learn from one half of the texts, the curve from the other
    found = class_snippets(rows.filter(F.col("hash") < half), snippets)
    if len(found) < 2:  # too few texts for two halves: both learn from all
        half, found = 0, class_snippets(rows, snippets)
    model = QualityModel(*("\n".join(found.get(c, [])).encode("utf-8", "replace") for c in (1, 0)))
    chosen = rows.filter(F.col("hash") >= half).select("class", "hash").distinct().orderBy(F.desc("hash"), "class").limit(calibration_rows)
    texts = (docs.select(text_hash(F.col(text_col)).alias("hash"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "hash")
             .groupBy("class", "hash").agg(F.min("text").alias("text")))
    scored = size_differences(texts, model, "class", "text").collect()
    if not scored:
        return model
    x, y = np.array([r["difference"] for r in scored]), np.array([float(r["class"]) for r in scored])
    return QualityModel(model.good, model.bad, *fit_curve(x, y))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``score``, the probability (0 to 1)
    that the text is good.  Empty and null texts get the score of no difference."""
    return size_differences(docs, model, id_col, text_col).select(id_col, "score")
