"""Rule-based quality filtering whose thresholds follow the data.

Fixed cut-offs misjudge languages and sources that differ in style.  Here every (language,
source) group gets its own upper fence for each measure, read from KLL quantile sketches:
third quartile plus ``FENCE`` times the interquartile range.  Sketches merge, so groups with
fewer than ``MIN_GROUP`` documents use the merged sketch of their language, and small languages
that of the whole corpus.  Only built-in functions run.

Null and blank texts have no words and fail.  Null languages and sources form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import WHITE, WHITE_RE, cut_lineage, let, read_table, windows, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP = 200
FENCE = 3.0

# Per measure: the least interquartile range assumed, so that a measure which is constant in a
# group (no symbols at all, say) does not reject the first document that differs.
SPREAD = {
    "chars_per_word": 1.5,
    "symbols_per_word": 0.1,
    "shouts_per_word": 0.1,
    "repeated_line_share": 0.1,
    "repeated_word_share": 0.06,
}


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more in the text."""
    def covered(positions: Column) -> Column:
        # Each window adds its words up to the next repeated window's start.
        steps = F.zip_with(positions, F.slice(positions, 2, F.size(positions)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(pairs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(pairs, k)["hash"] == x["hash"], F.lit(False))
        twice = F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(pairs), repeats))

    return let(windows(tokens, WINDOW), count)


def measure(docs: DataFrame) -> DataFrame:
    """Word and line statistics of every text; the input row is kept in the column ``document``."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)
    counted = docs.select(F.struct("*").alias("document")).select(
        "document",
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            repeated_words(w).cast("long").alias("n_repeat_words"))
            ).alias("w"),
        (F.length(text) - F.regexp_count(text, F.lit(WHITE_RE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_shouts"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))
            ).alias("l"),
    )
    n_words, n_lines = F.nullif("w.n_words", F.lit(0)), F.nullif("l.n", F.lit(0))
    n_dup_lines = (F.col("l.n") - F.col("l.distinct")).cast("long")
    return counted.select(
        "document", "w.n_words", "word_chars", "n_symbols", n_dup_lines.alias("n_dup_lines"),
        "w.n_repeat_words",
        (F.col("word_chars") / n_words).alias("chars_per_word"),
        (F.col("n_symbols") / n_words).alias("symbols_per_word"),
        (F.col("n_shouts") / n_words).alias("shouts_per_word"),
        (n_dup_lines / n_lines).alias("repeated_line_share"),
        (F.col("w.n_repeat_words") / n_words).alias("repeated_word_share"),
    )


def fences(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the upper fence of every measure."""
    groups = measured.groupBy(F.col("document.lang").alias("lang"), F.col("document.source").alias("source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in SPREAD))
    merged = lambda by: groups.groupBy(*by).agg(
        F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in SPREAD))
    by_lang, overall = merged(["lang"]).alias("l"), merged([]).alias("o")
    chosen = groups.alias("g").join(by_lang, F.expr("g.lang <=> l.lang")).join(F.broadcast(overall), how="left")

    def fence(m: str) -> Column:
        sketch = F.when(F.col("g.n") >= MIN_GROUP, F.col(f"g.{m}")).when(
            F.col("l.n") >= MIN_GROUP, F.col(f"l.{m}")).otherwise(F.col(f"o.{m}"))
        low, high = (F.when(F.kll_sketch_get_n_double(sketch) > 0,
                            F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.75))
        return (high + FENCE * F.greatest(high - low, F.lit(SPREAD[m]))).alias(f"max_{m}")

    return chosen.select("g.lang", "g.source", *map(fence, SPREAD))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` (fixed minimum rules) and ``kept`` (those and the group's fences)."""
    m, g = measured.alias("m"), limits.alias("g")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    inside = F.lit(True)
    for name in SPREAD:
        inside &= F.coalesce(F.col(f"m.{name}") <= F.col(f"g.max_{name}"), F.lit(True))
    joined = m.join(g, F.expr("m.document.lang <=> g.lang AND m.document.source <=> g.source"), "left")
    return joined.select("m.*", failed.alias("base_failed"), (~failed & inside).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    The statistics are computed once and kept without the texts; rejected rows are then left out by a
    hash of what the verdict depends on.
    """
    key = F.xxhash64(*(F.col(f"document.{c}") for c in ("doc_id", "text", "lang", "source")))
    measured = cut_lineage(measure(docs).withColumn("document", F.struct(
        key.alias("row_key"), "document.lang", "document.source")))
    rejected = judge(measured, fences(measured)).where("NOT kept").select("document.row_key").distinct()
    rows = docs.select(F.struct("*").alias("document")).withColumn("row_key", key)
    return rows.join(rejected, "row_key", "left_anti").select("document.*")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = measure(docs).withColumn("document", F.struct("document.doc_id", "document.lang", "document.source"))
    measured = cut_lineage(measured)
    return judge(measured, fences(measured)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
