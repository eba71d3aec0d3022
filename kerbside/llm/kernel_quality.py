"""Quality scores from document statistics: random Fourier features, ridge regression, calibration.

Each text becomes a dozen statistics of its characters, words and lines.  Random Fourier features
turn a linear model on them into an approximate Gaussian-kernel model.  Its normal equations are
sums over documents: every partition adds up its own, a tree of tasks adds the partitions, and the
driver solves one small system.  Isotonic regression over a fixed number of score bins then makes
the scores probabilities.

Null, empty and blank texts are scored like any other (all their statistics are 0).  Labels,
language, source and id are never inputs of a score.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import cut_lineage, read_table

FEATURES = 256
RIDGE = 1e-3
BANDWIDTH = 3.0
BINS = 500
SEED = 7
SYMBOLS = b"#*$%&|<>"


def statistics(text: str | None) -> list[float]:
    """Character, word and line statistics of one text."""
    data = (text or "").encode("utf-8", "replace")
    tokens = data.split()
    if not tokens:
        return [0.0] * 13
    chars = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, size = len(tokens), len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    pairs = set(zip(tokens, tokens[1:], strict=False))
    return [
        np.log1p(n),
        (size - chars[32] - chars[9:14].sum()) / n,
        len(set(tokens)) / n,
        len(pairs) / max(1, n - 1),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        chars[65:91].sum() / size,
        chars[48:58].sum() / size,
        chars[128:].sum() / size,
        min(4.0, sum(chars[c] for c in SYMBOLS) / n),
        min(4.0, chars[33] / n),
        (chars[44] + chars[46]) / n,
        max(map(len, tokens)) ** 0.5 / 10,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every text as an array of doubles."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, "doc_id long, x array<double>")


class KernelModel:
    """Standardisation, random projection, ridge weights and calibration steps."""

    def __init__(self, mean: np.ndarray, std: np.ndarray) -> None:
        rng = np.random.default_rng(SEED)
        self.mean, self.std = mean, np.where(std > 1e-9, std, 1.0)
        self.directions = rng.normal(0, 1 / BANDWIDTH, (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.edges, self.levels = np.array([0.5]), np.array([0.5])

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.std, -8, 8) @ self.directions + self.phases
        return np.hstack([np.cos(z) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.edges, self.levels)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: callable, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all rows of ``part(x, y)``, added within partitions and then up a tree."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch), batch.column("y").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])
    sums = rows.mapInArrow(partial, "total binary").rdd.map(lambda r: np.frombuffer(r.total).reshape(shape))
    return sums.treeReduce(np.add) if sums.getNumPartitions() else np.zeros(shape)


def isotonic(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to hits / rows, weighted by rows (pool adjacent violators)."""
    pools: list[list[float]] = []
    for h, n in zip(hits, rows, strict=True):
        pools.append([h, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([h / n for h, n, _ in pools], [int(k) for _, _, k in pools])


def fit(labelled: DataFrame) -> KernelModel:
    """Learn from rows (x, y) with y 0 or 1; the driver holds only sums of fixed size."""
    rows = labelled.select("x", F.col("y").cast("double").alias("y"))
    width = len(statistics(""))
    moments = _summed(rows, lambda x, y: np.vstack([np.full(width, len(x)), x.sum(0), (x * x).sum(0)]), (3, width))
    n = moments[0, 0]
    if n == 0:
        return KernelModel(np.zeros(width), np.ones(width))
    mean = moments[1] / n
    model = KernelModel(mean, np.sqrt(np.maximum(moments[2] / n - mean**2, 0)))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return z.T @ np.hstack([z, y[:, None]])
    system = _summed(rows, normal, (FEATURES + 1, FEATURES + 2))
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, system[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.minimum((model.raw(x) * BINS).astype(int), BINS - 1)
        return np.vstack([np.bincount(at, y, BINS), np.bincount(at, minlength=BINS)])
    hits, counts = _summed(rows, histogram, (2, BINS))
    used = np.flatnonzero(counts)
    model.edges, model.levels = (used + 0.5) / BINS, isotonic(hits[used], counts[used])
    return model


def score(measured: DataFrame, model: KernelModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) for rows of ``document_statistics``."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value.score(_matrix(batch)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "score"])
    return measured.mapInArrow(scored, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole document table; a third of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    measured = cut_lineage(document_statistics(read_table(spark, tables_dir, "documents")))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("y")).where(
        "y IS NOT NULL")
    model = fit(measured.where(~held_out).join(labels, "doc_id"))
    return score(measured, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
