"""Quality scores: ridge regression on random Fourier features, then isotonic calibration.

Each text is described by a few statistics of its form. Random Fourier
features of the standardised statistics approximate a Gaussian kernel, so a
linear ridge fit on them is a kernel regression. Partitions sum their part of
the normal equations; only these sums, whose size does not depend on the
data, reach the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from affinity.llm.labelled import held_out, teaching_labels
from affinity.sources.workspace import materialize, new_work_dir

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-2
SEED = 7
KEEP_SCORE = 0.3
# Scores are calibrated on this many equal steps of the raw score.
CALIBRATION_STEPS = 2000

_UPPER, _DIGIT, _MARK, _SPACE = 1, 2, 3, 4
_CLASS = np.zeros(256, np.uint8)
for _kind, _characters in ((_UPPER, string.ascii_uppercase), (_DIGIT, string.digits), (_MARK, string.punctuation)):
    _CLASS[list(_characters.encode())] = _kind
_CLASS[list(b" \t\n\r\x0b\x0c")] = _SPACE
STATISTICS = (
    "log_words", "word_bytes", "upper", "digits", "marks", "mark_pairs", "doubled_words", "log_doubled",
    "distinct_words", "repeated_lines", "words_per_line",
)


def text_statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS`` for one whole text; all 0 without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    kinds = _CLASS[np.frombuffer(data, np.uint8)]
    counts = np.bincount(kinds, minlength=5)
    visible = len(data) - counts[_SPACE]
    marks = kinds == _MARK
    doubled = sum(map(eq, words, words[1:]))
    lines = [line for line in data.split(b"\n") if not line.isspace() and line]
    return [
        float(np.log1p(len(words))),
        min(visible / len(words), 40.0),
        counts[_UPPER] / visible,
        counts[_DIGIT] / visible,
        counts[_MARK] / visible,
        np.count_nonzero(marks[1:] & marks[:-1]) / len(words),
        doubled / len(words),
        float(np.log1p(doubled)),
        # Long texts repeat words by nature; this exponent evens that out.
        len(set(words)) / len(words) ** 0.85,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(len(words) / len(lines))),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; a few hundred numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    calibrated: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """Uncalibrated scores of rows of statistics."""
        return fourier_features((statistics - self.mean) / self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores, 0 to 1."""
        return np.interp(self.raw(statistics), self.steps, self.calibrated)


def fourier_features(rows: np.ndarray, count: int = FOURIER_FEATURES) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((len(STATISTICS), count)) / KERNEL_WIDTH
    waves = np.cos(np.clip(rows, -8, 8) @ directions + random.uniform(0, 2 * np.pi, count)) * np.sqrt(2 / count)
    return np.hstack([waves, np.ones((len(rows), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (weighted least squares)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (v, w, n), (u, x, m) = blocks[-2], blocks.pop()
            blocks[-1] = [(v * w + u * x) / (w + x), w + x, n + m]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _summed(rows: DataFrame, part) -> np.ndarray:
    """The sum over all partitions of ``part(statistics, labels)``, a fixed-size matrix.

    Each partition returns one row per matrix row, and Spark adds those up.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(np.stack(batch["statistics"].to_numpy()), batch["label"].to_numpy(float))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": group["line"][:1], "sums": [np.sum(np.stack(group["sums"].to_numpy()), axis=0)]})

    shape = "line long, sums array<double>"
    lines = rows.mapInPandas(sums, shape).groupBy("line").applyInPandas(add, shape).orderBy("line").collect()
    return np.array([line.sums for line in lines])


def fit_quality(rows: DataFrame) -> QualityModel | None:
    """Fit on ``statistics, label`` (0 or 1); ``None`` without rows."""

    def moments(x: np.ndarray, _) -> np.ndarray:
        return np.vstack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)])

    sums = _summed(rows, moments)
    if not len(sums):
        return None
    mean = sums[1] / sums[0]
    scale = np.sqrt(np.maximum(sums[2] / sums[0] - mean**2, 1e-12))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = fourier_features((x - mean) / scale)
        return np.vstack([z.T @ z, y @ z])

    sums = _summed(rows, equations)
    normal, moment = sums[:-1], sums[-1]
    weights = np.linalg.solve(normal + RIDGE * np.eye(len(normal)), moment)
    middles = np.linspace(-0.5, 1.5, CALIBRATION_STEPS)
    model = QualityModel(mean, scale, weights, middles, middles)

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        step = np.abs(np.clip(model.raw(x), -0.5, 1.5)[:, None] + 0.5) * (CALIBRATION_STEPS - 1) / 2
        step = np.rint(step[:, 0]).astype(int)
        return np.vstack([np.bincount(step, w, CALIBRATION_STEPS) for w in (np.ones(len(y)), y)])

    seen, good = _summed(rows, histogram)
    used = seen > 0
    # Half a row of either class keeps scores off 0 and 1.
    rates = isotonic((good[used] + 0.5) / (seen[used] + 1), seen[used])
    return QualityModel(mean, scale, weights, middles[used], np.clip(rates, 0, 1))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Labels are learned from rows that are not held out (``labelled``). A null
    or empty text is scored like any other, by statistics of 0. Without any
    label to learn from, every score is 0.5.
    """
    statistics = F.udf(text_statistics, ArrayType(DoubleType()), useArrow=True)
    described = materialize(
        docs.select("doc_id", statistics("text").alias("statistics")),
        f"{new_work_dir(docs.sparkSession, 'quality')}/statistics",
    )
    model = fit_quality(described.join(teaching_labels(labels, "quality"), "doc_id").select("statistics", "label"))

    @F.pandas_udf(DoubleType())
    def score(rows: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(rows), 0.5))
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else np.empty(0))

    return described.select("doc_id", held_out().alias("held_out"), score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )
