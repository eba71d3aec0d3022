"""A language model of hashed maximum-entropy features, and scores of every text under it.

The next word is predicted in three steps: its class (a hash of its ending, so every word has one),
then its slot among the class's most frequent words or "another word", and for other words their
share of the class's counts.  Class and slot are softmaxes over hashed features of the words before:
the last word, the classes of the last three (with and without their order) and the last pair.

Training follows the gradient in parallel: every partition updates its own copy on its texts, the
changes are averaged up a tree of tasks, weighted by how often each feature was seen, and the next
round starts from there.  The rounds split the training texts, so each text is used once.

Word counts cover all training texts.  Words with at least ``FREQUENT`` of all tokens (so at most
1 / FREQUENT words) go to every task; the others are looked up by a join.

Null and empty texts have one token, their end.  Probabilities are given as log10.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import cut_lineage, read_table

CLASSES = SLOTS = 32
ROWS = 1 << 13
FREQUENT = 1e-6
ROUNDS = 2
STEP = 4096
RATE = 0.15
END = b"\n"  # no word holds a line break
ENDING = 3
PLACES = np.arange(ROWS * CLASSES // 2).reshape(ROWS, -1)  # where a row's pairs of weights are
LIMIT = np.float32(80)
ONES = np.ones(CLASSES, dtype=np.float32)  # summing by a product is faster; there are as many slots as classes


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """word (UTF-8 bytes) and its count n over all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch.column("text"):
                seen.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                             ["word", "n"])
    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words with their counts and slots, and the totals of every class."""

    def __init__(self, frequent: list[tuple[bytes, int]], classes: dict[int, tuple[int, int]]) -> None:
        self.counts = dict(frequent)
        self.tokens, self.words = (sum(c[k] for c in classes.values()) for k in (0, 1))
        totals = np.array([classes.get(k, (0, 0)) for k in range(CLASSES)], dtype=np.float64)
        self.slots: dict[bytes, int] = {}
        used, slot_counts = np.zeros(CLASSES, dtype=int), np.zeros((CLASSES, SLOTS))
        for word, n in sorted(frequent, key=lambda x: (-x[1], x[0])):
            k = word_class(word)
            if used[k] < SLOTS - 1:
                used[k] += 1
                self.slots[word] = used[k]
                slot_counts[k, used[k]] = n
        others = totals[:, 0] - slot_counts.sum(1)
        slot_counts[:, 0] = others
        # Unused slots keep next to no probability.
        slot_counts = np.where(slot_counts > 0, slot_counts + 0.5, 1e-20)
        slot_counts[:, 0] = others + 0.5
        self.slot_bias, self.class_bias = log_shares(slot_counts), log_shares(totals[:, 0] + 0.5)
        # Seen words of a class without a slot, and one more for all unseen ones, share its other slot.
        self.other_mass = np.log10(others + 0.5 * (totals[:, 1] - used + 1))


def word_class(word: bytes) -> int:
    return crc32(word[-ENDING:]) % CLASSES


class Texts:
    """The tokens of a batch of texts as arrays: word, class, slot and rows of the weight tables."""

    def __init__(self, texts: list[list[bytes]], vocabulary: Vocabulary) -> None:
        flat = [w for t in texts for w in t]
        encoded = pa.array(flat, pa.binary()).dictionary_encode()
        self.distinct, self.word = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        # Words are numbered as they appear, so a new one has a new highest number.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(self.word), prepend=-1))
        self.names = [flat[i] for i in first.tolist()]
        self.text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        classes = np.array([crc32(w[-ENDING:]) for w in self.names], dtype=np.int64) % CLASSES
        slots = np.array(list(map(vocabulary.slots.get, self.names, repeat(0))), dtype=np.int64)
        hashes = np.array(list(map(crc32, self.names)), dtype=np.int64)
        self.cls, self.slot = classes[self.word], slots[self.word]
        starts = np.concatenate([[True], self.text[1:] != self.text[:-1]])
        place = np.arange(len(flat)) - np.flatnonzero(starts)[self.text]

        def before(values: np.ndarray, k: int, none: int) -> np.ndarray:
            return np.where(place >= k, np.roll(values, k), none)
        last, c1, c2, c3 = before(hashes[self.word], 1, 1), *(before(self.cls, k, CLASSES) for k in (1, 2, 3))
        low, high = np.minimum(np.minimum(c1, c2), c3), np.maximum(np.maximum(c1, c2), c3)
        middle = c1 + c2 + c3 - low - high
        mixed = [last * 5 + 1, (c1 * 40 + c2) * 7 + 2, (low * 40 + middle) * 1640 + high * 11 + 3]
        self.class_rows = np.stack([(m * 2654435761 >> 7) & (ROWS - 1) for m in mixed], axis=1)
        inside = [last * 3 + self.cls * 7919 + 5, (c1 * 40 + c2) * 40 + self.cls * 104729 + 6]
        self.slot_rows = np.stack([(m * 2654435761 >> 7) & (ROWS - 1) for m in inside], axis=1)


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Logarithms of positive counts as shares of their row."""
    return np.log(counts / counts.sum(-1, keepdims=True)).astype(np.float32)


class Layer:
    """One softmax over the sum of its features' weight rows."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.seen = weights.copy(), np.zeros(ROWS, dtype=np.float32)
        self.pairs = self.weights.view(np.complex64).ravel()  # the same memory

    def sums(self, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Bias and weights of every outcome, within the range whose exponentials are finite."""
        total = bias + self.weights.take(rows[:, 0], 0)
        for k in range(1, rows.shape[1]):
            total += self.weights.take(rows[:, k], 0)
        return np.clip(total, -LIMIT, LIMIT, out=total)

    def log_probability(self, rows: np.ndarray, bias: np.ndarray, target: np.ndarray) -> np.ndarray:
        total = self.sums(rows, bias)
        return total[np.arange(len(target)), target] - np.log(np.exp(total) @ ONES)

    def learn(self, rows: np.ndarray, bias: np.ndarray, target: np.ndarray) -> None:
        """One gradient step; a row that many of the tokens share moves by the root of their number."""
        slope = np.exp(self.sums(rows, bias))
        slope *= (-1 / (slope @ ONES))[:, None]
        slope[np.arange(len(target)), target] += 1
        for k in range(rows.shape[1]):
            row = rows[:, k]
            n = np.bincount(row, minlength=ROWS).astype(np.float32)
            step = slope * (RATE / np.sqrt(n.take(row)))[:, None]
            # Weights are added in pairs, as complex numbers: half as many additions.
            np.add.at(self.pairs, PLACES.take(row, 0).ravel(), step.view(np.complex64).ravel())
            self.seen += n


def train(docs: DataFrame, vocabulary: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the class and slot layers after all rounds."""
    weights = np.zeros((2, ROWS, CLASSES), dtype=np.float32)
    spark = docs.sparkSession
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def updated(batches: Iterator[pa.RecordBatch], start: Broadcast = start) -> Iterator[pa.RecordBatch]:
            v, layers = vocabulary.value, [Layer(w) for w in start.value]
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    texts = batch.column("text").slice(first, 256).to_pylist()
                    t = Texts([tokens(x) for x in texts], v)
                    for a in range(0, len(t.word), STEP):
                        s = slice(a, a + STEP)
                        layers[0].learn(t.class_rows[s], v.class_bias, t.cls[s])
                        layers[1].learn(t.slot_rows[s], v.slot_bias.take(t.cls[s], 0), t.slot[s])
            changes = [np.hstack([(m.weights - w) * m.seen[:, None], m.seen[:, None]])
                       for m, w in zip(layers, start.value, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([np.stack(changes).astype(np.float32).tobytes()])], ["change"])
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text")
        changes = part.mapInArrow(updated, "change binary").rdd.map(
            lambda r: np.frombuffer(r.change, dtype=np.float32).reshape(2, ROWS, CLASSES + 1))
        if changes.getNumPartitions():
            total = changes.treeReduce(np.add, depth=3)
            weights = weights + total[:, :, :-1] / np.maximum(total[:, :, -1:], 1)
    return weights[0], weights[1]


def score(docs: DataFrame, counts: DataFrame, vocabulary: Broadcast, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, layers = vocabulary.value, [Layer(w) for w in shared.value]
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                t = Texts([tokens(x) for x in batch.column("text").to_pylist()], v)
                model = np.zeros(len(t.word))
                for a in range(0, len(t.word), STEP):
                    s = slice(a, a + STEP)
                    model[s] = layers[0].log_probability(t.class_rows[s], v.class_bias, t.cls[s])
                    model[s] += layers[1].log_probability(t.slot_rows[s], v.slot_bias.take(t.cls[s], 0), t.slot[s])
                model = model / np.log(10) - np.where(t.slot == 0, v.other_mass[t.cls], 0)
                known = np.array(list(map(v.counts.get, t.names, repeat(0))), dtype=np.float64)[t.word]
                share = np.where(known > 0, np.log10(known + 0.5), 0)
                total = lambda x, t=t, n=batch.num_rows: np.bincount(t.text, x, n)
                # A text's own row has a word that no text contains, different for each, so the join spreads them.
                marks = pa.array([END + str(x).encode() for x in batch.column("row").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), marks, pa.array(total(None).astype(np.int64)),
                     pa.array(total(known > 0).astype(np.int64)), pa.array(total(share)),
                     pa.array(total(model + np.where(t.slot == 0, share, 0)))],
                    ["row", "doc_id", "word", "n", "known", "base", "model"])
                # Rare words, once per text, to be looked up.
                pairs, n = np.unique((t.text * len(t.names) + t.word)[known == 0], return_counts=True)
                rows = batch.column("row").take(pa.array(pairs // len(t.names)))
                zero = pa.array(np.zeros(len(n)))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.nulls(len(n), pa.int64()), t.distinct.take(pa.array(pairs % len(t.names))),
                     pa.array(n), pa.array(np.zeros(len(n), dtype=np.int64)), zero, zero],
                    ["row", "doc_id", "word", "n", "known", "base", "model"])

    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    parts = keyed.mapInArrow(scored, "row long, doc_id long, word binary, n long, known long, base double, model double")
    own = F.startswith("word", F.lit(END))
    rare = lambda x: F.sum(F.when(own, 0).otherwise(x))
    totals = parts.join(counts.withColumnRenamed("n", "count"), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum(F.when(own, F.col("n")).otherwise(0)).alias("n"),
        (F.sum("known") + rare(F.when(F.col("count") > 0, F.col("n")).otherwise(0))).alias("n_known"),
        F.sum("base").alias("base"), F.sum("model").alias("model"),
        rare(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("share"))
    v = vocabulary.value
    mass = float(np.log10(v.tokens + 0.5 * (v.words + 1)))
    return totals.select(
        "doc_id", F.col("n").alias("n_tokens"), "n_known",
        (F.col("base") + F.col("share") - F.col("n") * F.lit(mass)).alias("base_score"),
        (F.col("model") + F.col("share")).alias("score"))


def fit(docs: DataFrame) -> tuple[DataFrame, Broadcast, tuple[np.ndarray, np.ndarray]]:
    """Word counts, vocabulary and weights learned from all of ``docs``."""
    counts = cut_lineage(word_counts(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    ending = F.crc32(F.when(F.octet_length("word") > ENDING, F.substring("word", -ENDING, ENDING)).otherwise(F.col("word")))
    classes = counts.groupBy((ending % CLASSES).alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    frequent = counts.where(F.col("n") >= max(1.0, FREQUENT * total)).collect()
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(
        [(bytes(r.word), r.n) for r in frequent], {r.k: (r.n, r.words) for r in classes.collect()}))
    return counts, vocabulary, train(docs, vocabulary)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole document table; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    counts, vocabulary, weights = fit(docs.where(~held_out))
    return score(docs, counts, vocabulary, weights).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.value.tokens).cast("long").alias("train_tokens"), "base_score", "score")
