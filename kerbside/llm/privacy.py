"""Find and redact personal data, including terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.  Redacting
them alone can leave terms that still identify them: a name that stands next to one address
wherever it occurs.  The corpus tells which: a term discloses an entity when at least ``SHARE`` of
all its occurrences lie within ``REACH`` words of that entity, in ``SUPPORT`` or more different
contexts (copies of a passage are one context).  In information terms, the pointwise mutual
information of term and entity then comes within log2(1 / SHARE) bits of the entity's whole
information.  Such terms are marked and redacted wherever they occur: alone, they still lead to the
entity.

Null and empty texts hold nothing.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import cut_lineage, read_table

KINDS = ("email", "ip", "card", "phone", "term")
REACH = 6
SUPPORT = 3
SHARE = 0.5
# Size of the table of term hashes that every task gets to skip words which are no candidates.
HASHES = 1 << 20
MARKS = " \t\n\x0b\x0c\r"
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|"

WORD = re.compile(r"[^ \t-\r]+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain; searched from each @, so long words cost no more."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind as an index of KINDS, end) of all pattern matches, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def words_before(text: str, start: int) -> list[re.Match]:
    """The last REACH words that end before ``start``, however long they are."""
    size = 40 * REACH
    while True:
        low = max(0, start - size)
        found = list(WORD.finditer(text, low, start))
        # The first word may be cut off by the search's own start.
        if low == 0 or len(found) > REACH:
            return found[-REACH:]
        size *= 2


def nearby_terms(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The words within REACH of each span: entity, term, a hash of the context, and the place."""
    found = []
    for start, _, end in spans:
        entity = text[start:end].lower()
        before, after = words_before(text, start), list(islice(WORD.finditer(text, end), REACH))
        context = crc32(" ".join(m.group() for m in before + after).encode("utf-8", "replace"))
        for match in before + after:
            term = match.group().strip(PUNCTUATION)
            if term:
                a = match.start() + match.group().index(term)
                found.append({"entity": entity, "term": term.lower(), "context": context,
                              "start": a, "end": a + len(term)})
    return [t for t in found if not any(a < t["end"] and t["start"] < b for a, _, b in spans)]


SPANS = "array<struct<start: int, kind: int, end: int>>"
TERMS = "array<struct<entity: string, term: string, context: long, start: int, end: int>>"


def scan(docs: DataFrame) -> DataFrame:
    """row_key (hash of doc_id and text), doc_id, the pattern matches and the words around them."""
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [personal_spans(t) if t else [] for t in batch.text]
            terms = [nearby_terms(t, s) if s else [] for t, s in zip(batch.text, spans, strict=True)]
            yield pd.DataFrame({
                "row_key": batch.row_key, "doc_id": batch.doc_id, "terms": terms,
                "spans": [[dict(zip(("start", "kind", "end"), s, strict=True)) for s in x] for x in spans]})
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("string"), "text")
    return keyed.mapInPandas(scanned, f"row_key long, doc_id string, spans {SPANS}, terms {TERMS}").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def term_hashes(terms: DataFrame) -> np.ndarray:
    """Which hashes the words in column term have."""
    hashed = terms.select(F.pmod(F.crc32("term"), F.lit(HASHES)).cast("int").alias("h")).distinct()
    wanted = np.zeros(HASHES, dtype=bool)
    wanted[[r.h for r in hashed.collect()]] = True
    return wanted


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` (column term) occurs in all texts: term, total."""
    wanted = term_hashes(terms)
    if not wanted.any():
        return terms.select("term", F.lit(0).cast("long").alias("total"))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                seen.update((text or "").encode("utf-8", "replace").split())
            totals: Counter[str] = Counter()
            for word, n in seen.items():
                term = word.decode("utf-8", "replace").strip(PUNCTUATION).lower()
                if shared.value[crc32(term.encode()) % HASHES]:
                    totals[term] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["term", "n"])
    counts = docs.select("text").mapInArrow(counted, "term string, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("total")).join(terms.select("term").distinct(), "term")


def places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """row_key, start and end of every word of the texts that is one of ``terms`` (column term, distinct)."""
    shared = docs.sparkSession.sparkContext.broadcast(term_hashes(terms))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = lambda term: shared.value[crc32(term.encode("utf-8", "replace")) % HASHES]
        for batch in batches:
            found = []
            for row_key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                distinct = {w.decode("utf-8", "replace") for w in set((text or "").encode("utf-8", "replace").split())}
                hits = {w for w in distinct if wanted(w.strip(PUNCTUATION).lower())}
                spans = personal_spans(text) if hits else []
                for match in re.finditer(r"[^ \t-\r]+", text) if hits else ():
                    term = match.group().strip(PUNCTUATION)
                    if term and match.group() in hits:
                        start = match.start() + match.group().index(term)
                        end = start + len(term)
                        if not any(a < end and start < b for a, _, b in spans):
                            found.append((row_key, term.lower(), start, end))
            columns = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()), strict=True)], ["row_key", "term", "start", "end"])
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return keyed.mapInArrow(searched, "row_key long, term string, start int, end int").join(terms, "term").drop("term")


def disclosing_spans(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """row_key and the spans of all occurrences of terms that disclose an entity."""
    near = scanned.select("row_key", F.explode("terms").alias("t")).select("row_key", "t.*")
    by_context = near.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    candidates = cut_lineage(by_context.groupBy("entity", "term").agg(
        F.sum("n").alias("near"), F.count("*").alias("contexts")).where(F.col("contexts") >= SUPPORT))
    disclosing = cut_lineage(candidates.join(occurrences(docs, candidates), "term").where(
        F.col("near") >= SHARE * F.col("total")).select("term").distinct())
    # Terms written together with an entity, as in name<address>, are words of their own only in ``near``.
    marked = near.join(disclosing, "term").select("row_key", "start", "end")
    if not disclosing.isEmpty():
        marked = marked.unionByName(places(docs, disclosing))
    return marked.groupBy("row_key").agg(F.collect_set(
        F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("term_spans"))


def find(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` (pattern matches) and ``spans`` (those and disclosing terms) for every row."""
    scanned = cut_lineage(scan(docs))
    terms = disclosing_spans(docs, scanned)
    every = F.sort_array(F.concat("spans", F.coalesce("term_spans", F.array().cast(SPANS))))
    return scanned.join(terms, "row_key", "left").select("doc_id", F.col("spans").alias("base"), every.alias("spans"))


def redacted(texts: pd.Series, terms: pd.Series) -> pd.Series:
    """Each text with every span, overlapping ones as one, replaced by its kind in brackets."""
    def redact(text: str | None, more: list | None) -> str | None:
        if text is None:
            return None
        spans = sorted(personal_spans(text) + [(t["start"], t["kind"], t["end"]) for t in (more if more is not None else [])])
        parts, end = [], 0
        for a, kind, b in spans:
            if a >= end:
                parts += [text[end:a], f"[{KINDS[kind].upper()}]"]
            end = max(end, b)
        return "".join(parts) + text[end:]
    return pd.Series([redact(t, m) for t, m in zip(texts, terms, strict=True)], dtype=object)


def redact(docs: DataFrame) -> DataFrame:
    """The same documents with personal data and disclosing terms replaced, and n_chars brought up to date."""
    terms = disclosing_spans(docs, cut_lineage(scan(docs)))
    rows = docs.select(F.struct("*").alias("document")).withColumn(
        "row_key", F.xxhash64("document.doc_id", "document.text"))
    text = F.pandas_udf(redacted, "string")(F.col("document.text"), F.col("term_spans"))
    clean = rows.join(terms, "row_key", "left").select("document", text.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole document table."""
    found = find(read_table(spark, tables_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    names = F.array(*map(F.lit, KINDS))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, range(4)), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
