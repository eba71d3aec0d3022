"""Find benchmark passages in training documents, word substitutions included.

Spaced seeds: a fixed mask selects some positions of a short run of words and ignores the rest, so
its hash still agrees when an ignored word was replaced.  Items and documents are hashed under every
mask at every word.  A hit fixes how item and document line up, and the words around it are then
compared one by one: a passage counts when, in some stretch of ``STRETCH`` item words (the whole item
if shorter), at least ``SHARE`` of the words agree.  The masks miss no such passage: wherever the
other words stand, one mask fits between them.

Items of fewer than ``SHORT`` words count only where all their words agree; their hash covers the
whole item.  Words are compared without case and punctuation.  Null and blank texts overlap with
nothing.
Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import let, read_table

# 1: the word at this position is hashed, 0: it may differ.
MASKS = ("11101", "100111")
SHORT = 9
STRETCH = 16
SHARE = 0.75
# Seeds (24 bytes each) up to this number are sent to every task; beyond it both sides are shuffled.
MAX_BROADCAST_SEEDS = 2_000_000


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def seeds(tokens: Column, masks: Sequence[str]) -> Column:
    """(at, seed) for each mask at every position where it fits."""
    def under(w: Column, mask: str) -> Column:
        starts = F.when(F.size(w) >= len(mask), F.sequence(F.lit(0), F.size(w) - len(mask))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(
            F.lit(mask), *(F.get(w, i + p) for p, used in enumerate(mask) if used == "1")).alias("seed")))
    return let(tokens, lambda w: F.concat(*(under(w, mask) for mask in masks)))


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: ``row_key`` (hash of doc_id and text, never null), ``doc_id``, ``item_id``,
    ``matched_words`` and ``compared_words`` of the best alignment, ``doc_word`` (where the item's
    first word lies or would lie in the document, counted from 0).
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    item_words = items.select("item_id", plain_words(F.col("text")).alias("item_words")).where(
        F.size("item_words") > 0)
    length = F.size("item_words")
    whole = {r.n: "1" * r.n for r in item_words.where(length < SHORT).select(length.alias("n")).distinct().collect()}
    own = F.when(length >= SHORT, seeds(F.col("item_words"), MASKS))
    for n, mask in whole.items():
        own = own.when(length == n, seeds(F.col("item_words"), [mask]))
    index = item_words.select("item_id", (length < SHORT).alias("short"), F.explode(own).alias("s")).select(
        "item_id", "short", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed"))
    if index.count() <= MAX_BROADCAST_SEEDS:
        index = F.broadcast(index)
    probes = keyed.select("row_key", F.explode(seeds(plain_words(F.col("text")), [*MASKS, *whole.values()])).alias("s"))
    shift = F.col("at") - F.col("item_at")
    # All places of a short item agree alike, so the last one stands for them.
    hits = probes.select("row_key", F.col("s.at").alias("at"), F.col("s.seed").alias("seed")).join(index, "seed").groupBy(
        "row_key", "item_id", F.when(~F.col("short"), shift).alias("line_up")).agg(F.max(shift).alias("shift")).drop("line_up")

    # Only documents with a hit are read again; their words are compared with the item's.
    pairs = keyed.join(hits, "row_key").join(item_words, "item_id").withColumn(
        "doc_words", plain_words(F.col("text")))
    return _verified(pairs)


def _verified(pairs: DataFrame) -> DataFrame:
    first = F.greatest(F.lit(0), -F.col("shift"))
    length = F.least(F.size("item_words"), F.size("doc_words") - F.col("shift")) - first
    equal = F.zip_with(F.slice("item_words", first + 1, length),
                       F.slice("doc_words", first + F.col("shift") + 1, length),
                       lambda a, b: F.when(a == b, 1).otherwise(0))
    stretch = F.least(F.lit(STRETCH), F.size("item_words"))
    total = lambda x: F.aggregate(x, F.lit(0), lambda n, e: n + e)
    best = let(equal, lambda e: F.when(F.size(e) >= stretch, F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(e) - stretch + 1), lambda i: total(F.slice(e, i, stretch))))))
    found = pairs.select("row_key", "doc_id", "item_id", "shift", total(equal).alias("matched_words"),
                         length.alias("compared_words"), (best >= SHARE * stretch).alias("ok")).where("ok")
    top = F.max_by(F.struct("matched_words", "compared_words", F.col("shift").alias("doc_word")),
                   F.struct("matched_words", "shift"))
    return found.groupBy("row_key", "doc_id", "item_id").agg(top.alias("best")).select(
        "row_key", "doc_id", "item_id", "best.*")


def without_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    leaked = overlaps(docs, items).select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("document")).withColumn(
        "row_key", F.xxhash64("document.doc_id", "document.text"))
    return rows.join(leaked, "row_key", "left_anti").select("document.*")


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole document table."""
    return overlaps(read_table(spark, tables_dir, "documents"),
                    read_table(spark, tables_dir, "benchmark")).drop("row_key")
