"""Length-bucketed batches with the least padding.

A batch pads every text to its bucket's upper length.  The global histogram of lengths (one row
per length class, however many documents) goes to the driver, where dynamic programming picks the
bucket bounds that minimise the padding of the whole corpus.  Inside a bucket every row costs the
same, so a token budget is a fixed number of rows per batch, and rows are numbered without
gathering a bucket in one task: each (bucket, slice) is numbered by itself, and the slices' counts
give their offsets.

Lengths up to ``EXACT`` are their own class; above that a class spans 1/64 of its length or less,
which bounds the histogram at about ``EXACT`` + 64 rows per doubling.  Null, empty and blank texts
have length 0 and share one bucket; texts longer than the budget form batches of one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.text import WHITE_RE, cut_lineage, read_table

BUCKETS = 16
TOKEN_BUDGET = 32_768
EXACT = 1024
SLICE_ROWS = 10_000


def length_class(n: Column) -> Column:
    """The largest length that is bucketed like ``n``."""
    step = F.greatest(F.lit(1), F.shiftright(F.expr("1L << cast(floor(log2(greatest(n_tokens, 1))) as int)"), 6))
    return F.when(n <= EXACT, n).otherwise(F.ceil(n / step) * step).cast("long")


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend.  cost(i, j) pads the classes i..j to lengths[j]; a row of the table holds
    the best cost of the first classes with one bucket more than the row before.
    """
    size = len(lengths)
    if size == 0:
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.float64)])
    best = lengths * rows[1:] - tokens[1:]
    starts = [np.zeros(size, dtype=np.int64)]
    for _ in range(1, min(buckets, size)):
        now, start = best.copy(), np.zeros(size, dtype=np.int64)
        for j in range(1, size):
            i = np.arange(1, j + 1)
            cost = best[:j] + lengths[j] * (rows[j + 1] - rows[i]) - (tokens[j + 1] - tokens[i])
            k = int(np.argmin(cost))
            if cost[k] < now[j]:
                now[j], start[j] = cost[k], k + 1
        best = now
        starts.append(start)
    bounds, j = [], size - 1
    for start in reversed(starts):
        bounds.append(int(lengths[j]))
        if start[j] == 0:
            break
        j = start[j] - 1
    return bounds[::-1]


def token_counts(docs: DataFrame) -> DataFrame:
    """Each document's id and its number of words."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    n = F.when(F.length(text) > 0, F.regexp_count(text, F.lit(WHITE_RE + "+")) + 1).otherwise(0)
    return docs.select("doc_id", n.cast("long").alias("n_tokens"))


def batches(sized: DataFrame, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Give every row (doc_id, n_tokens) its bucket, batch and place in the batch.

    Adds ``bucket_length`` (padded length), ``batch`` (numbered within the bucket), ``place`` and
    ``padding``.  Every batch but a bucket's last is full.
    """
    sized = cut_lineage(sized.withColumn("class", length_class(F.col("n_tokens"))))
    spark = sized.sparkSession
    histogram = sized.groupBy("class").agg(F.count("*").alias("rows"), F.max("n_tokens").alias("longest"))
    found = sorted(map(tuple, histogram.collect()))
    classes, counts, longest = (np.array([r[k] for r in found], dtype=np.int64) for k in range(3))
    uppers = optimal_bounds(longest, counts, buckets)
    upper_of = [(int(c), next(u for u in uppers if u >= n)) for c, n in zip(classes, longest, strict=True)]
    bounds = spark.createDataFrame(upper_of, "class long, bucket_length long")
    slices = 1 + int(counts.sum()) // SLICE_ROWS
    placed = sized.join(F.broadcast(bounds), "class").drop("class").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(slices)))
    key = ["bucket_length", "slice"]
    before = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*key).agg(F.count("*").alias("rows")).select(
        *key, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1))))
    numbered = placed.withColumn("row", F.row_number().over(
        Window.partitionBy(*key).orderBy("n_tokens", "doc_id")) - 1)
    row = F.col("row") + F.col("offset")
    return numbered.join(offsets, key).select(
        "doc_id", "n_tokens", "bucket_length", F.floor(row / per_batch).alias("batch"),
        (row % per_batch).alias("place"), (F.col("bucket_length") - F.col("n_tokens")).alias("padding"))


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch plan of the whole document table."""
    return batches(token_counts(read_table(spark, tables_dir, "documents")))
