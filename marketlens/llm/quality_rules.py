"""Outlying documents by an isolation forest over text statistics.

Trees split small samples of documents at random values of random statistics.
A document that few splits set apart is unlike the rest. How unlike it may be is
calibrated on labelled documents. A fault that a large part of the corpus shares
is not outlying, and needs a rule of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.sampling import bounded_sample
from marketlens.llm.text_statistics import STATISTICS, text_statistics
from marketlens.session import shared_dir


def ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the trees split on: word length, and the shares of symbols, exclamation marks and capitals.

    Repeated words and lines are left to fixed rules: a few good texts repeat a
    little, most not at all, so any repetition would look outlying.
    """
    c = {name: np.asarray(values, np.float64) for name, values in counts.items()}
    n, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([c["word_chars"] / n, c["n_symbols"] / n, c["n_exclaims"] / n, c["n_capitals"] / chars])


def _average_path(n: np.ndarray) -> np.ndarray:
    """The mean depth at which a random binary tree over ``n`` rows sets one apart."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Complete binary trees: node i's children are 2i + 1 (below the split value) and 2i + 2."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    expected: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, size: int, seed: int = 11) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(size, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1) - 1
        feature, value, path = np.zeros((trees, nodes), np.int64), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for t in range(trees):
            held = {0: rows[rng.choice(len(rows), size, replace=False)]}
            for node in range(nodes):
                own, level = held.pop(node, rows[:0]), (node + 1).bit_length() - 1
                path[t, node] = level + _average_path(len(own))
                if level == depth:
                    continue
                spread = np.flatnonzero(np.ptp(own, axis=0) > 0) if len(own) > 1 else []
                if not len(spread):  # a leaf: what comes here goes on to a child of the same path length
                    value[t, node] = np.inf
                    held[2 * node + 1] = own
                    continue
                f = feature[t, node] = rng.choice(spread)
                value[t, node] = rng.uniform(own[:, f].min(), own[:, f].max())
                below = own[:, f] < value[t, node]
                held[2 * node + 1], held[2 * node + 2] = own[below], own[~below]
        # Below a leaf the level still grows, so a leaf's own path length is handed down.
        for t in range(trees):
            for node in np.flatnonzero(np.isinf(value[t])):
                for child in (2 * node + 1, 2 * node + 2):
                    path[t, child] = path[t, node]
                    if child < nodes // 2:
                        value[t, child] = np.inf
        return cls(feature, value, path, float(max(_average_path(size), 1e-9)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the easier a row is set apart."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(path).bit_length() - 1):
                node = 2 * node + 1 + (rows[at, feature[node]] >= value[node])
            total += path[node]
        return 2 ** (-total / len(self.feature) / self.expected)


def fit_forest(statistics: DataFrame, key: str, *, trees: int = 100, size: int = 256) -> IsolationForest | None:
    """A forest over a sample of at most about ``trees * size`` rows; None if there are no rows.

    Rows without a word are left out.
    """
    sample = bounded_sample(statistics.where("n_words > 0"), key, trees * size).select(*STATISTICS).toPandas()
    return IsolationForest.fit(ratios(dict(sample.items())), trees, size) if len(sample) else None


def outlier_scores(statistics: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``statistics`` with ``outlier_score``; 0 without a forest."""
    kept = statistics.drop("outlier_score")
    if forest is None:
        return kept.withColumn("outlier_score", F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("outlier_score", pa.array(forest.score(ratios({c: batch[c].to_numpy(zero_copy_only=False) for c in STATISTICS}))))

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("outlier_score", "double"))


def calibrated_threshold(labelled: DataFrame, *, score_col: str, good_col: str, max_loss: float = 0.002, bins: int = 2000) -> float:
    """The lowest score from which on at most ``max_loss`` of all good rows lie.

    ``good_col`` is true or false; rows with a null are ignored. Scores are
    from 0 to 1. Without good rows the threshold is above all scores.
    """
    counts = (labelled.where(F.col(good_col)).groupBy(F.ceil(F.col(score_col) * bins).cast("int").alias("bin")).count()
              .where("bin is not null").collect())
    total = sum(row["count"] for row in counts)
    lost, threshold = 0, 2.0
    if total:
        by_bin = {row["bin"]: row["count"] for row in counts}
        for b in range(bins, -1, -1):
            lost += by_bin.get(b, 0)
            if lost > max_loss * total:
                return b / bins
            threshold = (b - 1) / bins
    return threshold


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", good_col: str = "quality",
    min_words: int = 50, max_repeat_percent: int = 50, max_loss: float = 0.002,
) -> DataFrame:
    """Fixed rules and the forest's verdict for each document.

    Returns ``id_col``, ``STATISTICS``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated
    runs), ``outlier_score`` and ``kept`` (neither failed nor an outlier). Other
    columns are ignored. ``labels`` has ``id_col`` and a ``good_col`` of 0 or 1;
    the threshold is set so that the forest drops at most ``max_loss`` of the
    good documents that pass the fixed rules. Without labels it drops none.

    Null and empty texts have no words and fail. Repeated rows are judged each.
    """
    shared_dir(docs.sparkSession)
    counted = text_statistics(docs.select(id_col, text_col), text_col=text_col).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)).checkpoint()
    scored = outlier_scores(counted, fit_forest(counted, id_col))
    good = labels.where(F.col(good_col) == 1).select(id_col, F.lit(True).alias("good")).distinct()
    threshold = calibrated_threshold(scored.where("not base_failed").join(good, id_col), score_col="outlier_score", good_col="good", max_loss=max_loss)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("outlier_score") <= threshold))
