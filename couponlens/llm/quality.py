"""A quality classifier over statistics of whole documents.

Random Fourier features of the statistics approximate a Gaussian kernel.  Each
partition sums its part of the normal equations, which give a ridge fit; an
isotonic curve through the scores that each labelled document gets from the
fit without itself turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.common import written

STATISTICS = ["length", "word_length", "upper", "letters", "digits", "marks", "symbols", "distinct_words",
              "repeated_lines", "line_length", "entropy", "space"]
FEATURES, KERNEL_WIDTH, RIDGE, SEED = 128, 4.0, 0.1, 11
#: Resolution of the calibration curve; scores lie around 0 to 1.
BINS = 1000


def text_statistics(text: str) -> list[float]:
    """The numbers that the classifier sees of a text, all of them for an empty one 0."""
    if not text:
        return [0.0] * len(STATISTICS)
    data = text.encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = count / len(data)
    words, lines = text.split(), text.split("\n")
    upper, lower = share[65:91].sum(), share[97:123].sum()
    marks = share[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    letters = upper + lower + share[128:].sum()
    digits, space = share[48:58].sum(), share[[9, 10, 13, 32]].sum()
    some = share[share > 0]
    return [float(x) for x in (
        np.log1p(len(words)), len(text) / (len(words) + 1), upper / (letters + 1e-9), letters, digits, marks,
        1 - letters - digits - space - marks, len(set(words)) / (len(words) + 1) * np.log1p(len(words)),
        1 - len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)), -(some * np.log2(some)).sum(), space)]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``statistics``; a null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             names=[id_col, "statistics"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, statistics array<double>")


@dataclass
class QualityModel:
    """A fitted classifier: scaling, random features, weights and calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant."""
        scaled = np.clip((statistics - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.shifts)) * np.cos(scaled @ self.directions + self.shifts)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities of label 1; within a flat part of the curve the fit still decides."""
        fit = self.features(statistics) @ self.weights
        return 0.998 * np.interp(fit, *self.curve) + 0.002 / (1 + np.exp(-4 * (fit - 0.5)))


def inverted(matrix: np.ndarray) -> np.ndarray:
    """Inverse of a small positive definite matrix, by elimination in place.

    It uses no threads of a linear algebra library, which can block the
    driver's Python beside a running JVM.
    """
    left = matrix.copy()
    for n, pivot in enumerate(np.eye(len(matrix), dtype=bool)):
        row, column, own = left[n] / left[n, n], left[:, n].copy(), left[n, n]
        left -= column[:, None] * row
        left[n], left[:, n] = row, -column / own
        left[pivot, n] = 1 / own
    return left


def isotonic(at: np.ndarray, ones: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares ``ones / count``, pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for x, one, n in zip(at, ones, count):
        blocks.append([x * n, one, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit_quality(labelled: DataFrame, features: int = FEATURES, width: float = KERNEL_WIDTH,
                ridge: float = RIDGE) -> QualityModel:
    """Fits rows of ``statistics`` and ``label`` (0 or 1).

    Only sums reach the driver: one for each pair of features and one for
    each bin of scores.  Without labelled rows every score is about one half.
    """
    rows = labelled.where("label is not null and statistics is not null").select(
        "statistics", F.col("label").cast("double").alias("label"))
    n = len(STATISTICS)
    sums = rows.agg(F.count("*"), *[f(F.col("statistics")[i]) for i in range(n) for f in (F.avg, F.stddev_pop)]).first()
    draw = np.random.default_rng(SEED)
    directions, shifts = draw.normal(0, 1 / width, (n, features)), draw.uniform(0, 2 * np.pi, features)
    if not sums[0]:
        return QualityModel(np.zeros(n), np.ones(n), directions, shifts, np.zeros(features + 1),
                            (np.zeros(1), np.full(1, 0.5)))
    scale = np.array(sums[2::2])
    model = QualityModel(np.array(sums[1::2]), np.where(scale > 1e-9, scale, 1.0), directions, shifts,
                         np.zeros(features + 1), (np.zeros(1), np.zeros(1)))
    size = features + 2  # the features, the constant and the label

    def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                row = np.column_stack([model.features(np.array(batch.column(0).to_pylist())), batch.column(1).to_numpy()])
                total += row.T @ row
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.mapInArrow(matrices, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(size * size)
    total[[c[0] for c in cells]] = [c[1] for c in cells]
    total = total.reshape(size, size)
    inverse = inverted(total[:-1, :-1] + ridge * np.eye(size - 1))
    model.weights = (inverse * total[:-1, -1]).sum(1)

    def without_itself(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row = model.features(np.array(batch.column(0).to_pylist()))
                label, own = batch.column(1).to_numpy(), np.minimum(((row @ inverse) * row).sum(1), 0.99)
                fit = label - (label - row @ model.weights) / (1 - own)
                yield pa.RecordBatch.from_arrays([pa.array(np.round(np.clip(fit, -1, 2) * BINS).astype(np.int64)),
                                                  pa.array(label)], names=["bin", "label"])

    bins = sorted(rows.mapInArrow(without_itself, "bin long, label double").groupBy("bin")
                  .agg(F.sum("label"), F.count("*")).collect())
    at, ones, count = np.array(bins, float).T
    model.curve = isotonic(at / BINS, ones, count)
    return model


def score_quality(statistics: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """One row per row of statistics: id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(np.array(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    id_type = statistics.schema[id_col].dataType.simpleString()
    scored = statistics.select(id_col, "statistics").mapInArrow(run, f"`{id_col}` {id_type}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Fits on the documents that ``labels`` (id and label) names and scores all."""
    found = written(document_statistics(docs, id_col, text_col), "statistics")
    labelled = found.join(labels.select(id_col, F.col(label_col).alias("label")), id_col)
    return score_quality(found, fit_quality(written(labelled, "labelled")), id_col)
