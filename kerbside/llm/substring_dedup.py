"""Remove long passages that an earlier document already has, byte by byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a document with a smaller
doc_id goes.  Suffix arrays find the equal strings, and three steps keep them small:

1. The smallest hash of the ``GRAM``-byte strings inside a window of ``LENGTH`` bytes is its key.
   Equal windows have equal keys, and neighbouring windows mostly share one.  Hash ranges decide
   which keys occur in two documents or more.
2. Documents meet in groups of a bounded size, whose members only their row keys decide.  A group cuts
   out the stretches of windows with shared keys and sends each distinct one once, so a passage that a
   third of the corpus has costs one copy a group.
3. Stretches meet by key and are joined into one text per task.  Two-stage sorting builds its suffix
   array: only suffixes smaller than their successors are sorted directly, the others are induced
   by a scan over the buckets of first bytes.  Neighbours with a common prefix of LENGTH bytes hold
   the same string.
4. The answers go back to the groups, which cut the same stretches again and remove what is repeated.

Null and short texts lose nothing.  A null doc_id counts as larger than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import cut_lineage, read_table

LENGTH = 50
GRAM = 16
RANGE_KEYS = 1_000_000
GROUP_BYTES = 16_000_000  # of the texts that meet in one group
TASK_BYTES = 2_000_000  # of text whose stretches are compared in one task
LAST = (1 << 63) - 1
SEVERAL = -1  # in place of a row key: documents of one batch share the key

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _words(codes: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number."""
    return np.ndarray((len(codes) - 7,), dtype=">u8", buffer=codes, strides=(1,)).astype(np.uint64)


def window_keys(data: bytes) -> np.ndarray:
    """The key of every window of LENGTH bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.uint64)
    w = _words(np.frombuffer(data, dtype=np.uint8))
    h = (w[:-8] * _A) ^ (w[8:] * _B)
    h = (h ^ (h >> np.uint64(29))) * _B
    h ^= h >> np.uint64(32)
    span, size = LENGTH - GRAM + 1, 1
    while size * 2 <= span:
        h, size = np.minimum(h[:-size], h[size:]), size * 2
    return np.minimum(h[:len(h) - (span - size)], h[span - size:])


def stretches(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every run of equal keys."""
    if not len(keys):
        return keys.astype(np.int64), keys.astype(np.int64)
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(keys) - 1]])


def distinct_keys(data: bytes) -> np.ndarray:
    """The distinct keys of a text, sorted."""
    keys = window_keys(data)
    return np.unique(keys[stretches(keys)[0]])


def _numbers(column: pd.Series, dtype: type) -> np.ndarray:
    """What all packed values of a column hold."""
    return np.frombuffer(b"".join(column), dtype=dtype)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def _packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """One row for every part, with its values of each column as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = _runs(part)
    ends = np.append(starts, len(part))[1:]
    rows: dict[str, list] = {"part": part[starts].tolist()}
    for name, values in columns.items():
        values = values[order]
        rows[name] = [values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    return rows


def shared_keys(docs: DataFrame, total_bytes: int, groups: int) -> DataFrame:
    """For every group (part), row keys and the lower halves of their keys that occur in other rows too.

    A batch asks once for each key, however many of its documents have it.
    """
    ranges = 1 + total_bytes // (RANGE_KEYS * 16)
    schema = pa.schema([("part", pa.int64()), ("ids", pa.binary()), ("keys", pa.binary())])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row_key").to_numpy(zero_copy_only=False)
            own = [distinct_keys(t.as_py() or b"") for t in batch.column("data")]
            if not sum(map(len, own)):
                continue
            keys, owner = np.concatenate(own), np.repeat(ids, list(map(len, own)))
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            starts = _runs(keys)
            alone = np.minimum.reduceat(owner, starts) == np.maximum.reduceat(owner, starts)
            known = ~np.repeat(alone, np.diff(np.append(starts, len(keys))))
            # Keys that two documents of this batch share need no answer; others learn of them by a mark.
            rows = _packed(-1 - owner[known] % groups, {"ids": owner[known], "keys": keys[known].astype(np.uint32)})
            yield pa.RecordBatch.from_pydict(rows, schema)
            keys, owner = keys[starts], np.where(alone, owner[starts], SEVERAL)
            # Keys are minima, so their range is taken from lower bits, which are even.
            part = (keys >> np.uint64(32) & np.uint64(0xFFFFFF)) * np.uint64(ranges) >> np.uint64(24)
            order = np.argsort(owner, kind="stable")  # runs of one owner compress well
            rows = _packed(part[order].astype(np.int64), {"ids": owner[order], "keys": keys[order].astype(np.uint32)})
            yield pa.RecordBatch.from_pydict(rows, schema)

    def answered(pieces: pd.DataFrame) -> pd.DataFrame:
        ids, keys = _numbers(pieces.ids, np.int64), _numbers(pieces["keys"], np.uint32)
        if len(ids) and pieces.part.iloc[0] >= 0:
            order = np.argsort(keys, kind="stable")
            ids, keys = ids[order], keys[order]
            starts = _runs(keys)
            several = (np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)) | (ids[starts] == SEVERAL)
            shared = np.repeat(several, np.diff(np.append(starts, len(keys)))) & (ids != SEVERAL)
            ids, keys = ids[shared], keys[shared]
        order = np.argsort(ids, kind="stable")
        return pd.DataFrame(_packed(ids[order] % groups, {"ids": ids[order], "keys": keys[order]}))

    sent = docs.select("row_key", "data").mapInArrow(asked, "part long, ids binary, keys binary")
    salt = F.when(F.col("part") < 0, F.xxhash64("ids")).otherwise(0)
    return sent.groupBy("part", salt.alias("salt")).applyInPandas(answered, "part long, ids binary, keys binary")


def wanted_stretches(data: bytes, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window and key of every stretch whose key is wanted (given by lower halves)."""
    own = window_keys(data)
    a, b = stretches(own)
    use = np.isin(own[a].astype(np.uint32), wanted)
    return a[use], b[use], own[a[use]]


class Places:
    """The stretches with shared keys in one group of documents.

    The same documents and keys give the same numbers in whatever order they arrive.
    """

    def __init__(self, texts: pd.DataFrame, keys: pd.DataFrame) -> None:
        ids, halves = _numbers(keys.ids, np.int64), _numbers(keys["keys"], np.uint32)
        order = np.argsort(ids, kind="stable")
        ids, halves = ids[order], halves[order]
        starts = _runs(ids)
        wanted = dict(zip(ids[starts].tolist(), np.split(halves, starts[1:]), strict=False))
        rows = texts[texts.row_key.isin(wanted)].drop_duplicates("row_key").sort_values("row_key")
        pieces: dict[bytes, int] = {}
        number, first, key, row = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.uint64)], [np.zeros(0, int)]
        for n, (row_key, data) in enumerate(zip(rows.row_key, rows.data, strict=True)):
            a, b, k = wanted_stretches(data, wanted[row_key])
            number.append(np.array([pieces.setdefault(data[i:j], len(pieces)) for i, j in
                                    zip(a.tolist(), (b + LENGTH).tolist(), strict=True)], dtype=int))
            first.append(a)
            key.append(k)
            row.append(np.full(len(a), n))
        self.pieces = list(pieces)
        self.number, self.first, self.key, row = map(np.concatenate, (number, first, key, row))
        self.row_key, self.doc_id = rows.row_key.to_numpy()[row], rows.doc_id.to_numpy()[row]


def distinct_pieces(places: Places, tasks: int) -> Iterator[dict]:
    """For every task, the group's distinct stretches with the smallest and largest doc_id that has each."""
    n = len(places.pieces)
    low, high, task = np.full(n, LAST), np.full(n, -LAST), np.empty(n, dtype=np.int64)
    np.minimum.at(low, places.number, places.doc_id)
    np.maximum.at(high, places.number, places.doc_id)
    task[places.number] = (places.key * _A >> np.uint64(32)) % np.uint64(tasks)
    sizes = np.array(list(map(len, places.pieces)), dtype=np.int32)
    rows = _packed(task, {"numbers": np.arange(n, dtype=np.int32), "sizes": sizes, "low": low, "high": high})
    for k, (part, numbers) in enumerate(zip(rows["part"], rows["numbers"], strict=True)):
        data = b"".join(places.pieces[i] for i in np.frombuffer(numbers, dtype=np.int32))
        yield {c: v[k] for c, v in rows.items()} | {
            "part": part, "pieces": pa.compress(data, codec="zstd", asbytes=True)}


def strings(codes: np.ndarray, length: int) -> np.ndarray:
    """The string of ``length`` bytes from every position (zeros follow the end)."""
    padded = np.concatenate([codes, np.zeros(length, dtype=np.uint8)])
    return np.ndarray((len(codes),), dtype=f"S{length}", buffer=padded, strides=(1,))


def suffix_array(codes: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Positions ordered by their suffixes, compared to ``depth`` bytes at least (two-stage sorting)."""
    n = len(codes)
    # A suffix is smaller than its successor if the next byte that differs is larger.  The end is smallest.
    change = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
    rises = np.append(codes[change[:-1] + 1] > codes[change[:-1]], False)
    small = np.repeat(rises, np.diff(np.concatenate([[-1], change])))
    direct = np.flatnonzero(small)
    direct = direct[np.argsort(strings(codes, depth)[direct])]

    starts = np.searchsorted(codes[direct], np.arange(257))  # direct is ordered by first byte
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[codes[n - 1]].append(np.array([n - 1]))  # the last suffix is larger than the empty one
    result = []
    for byte in range(256):
        induced = waiting[byte]
        wave = np.concatenate(induced) if induced else np.zeros(0, dtype=np.int64)
        bucket = []
        while len(wave):  # runs of one byte induce each other, one step at a time
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[codes[before] == byte]
        bucket.append(direct[starts[byte]:starts[byte + 1]])
        done = np.concatenate(bucket)
        result.append(done)
        before = done[done > 0] - 1
        before = before[codes[before] > byte]
        order = np.argsort(codes[before], kind="stable")
        before = before[order]
        present, cuts = np.unique(codes[before], return_index=True)
        for b, part in zip(present, np.split(before, cuts[1:]) if len(cuts) else [], strict=False):
            waiting[b].append(part)
    return np.concatenate(result)


def common_prefix_reaches(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares ``length`` bytes with the one before it in the suffix array."""
    ordered = strings(codes, length)[order]
    same = ordered[1:] == ordered[:-1]
    return np.concatenate([[False], same])


def first_owners(pieces: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For every window of every piece, the smallest owner of a piece that holds the same string."""
    codes = np.frombuffer(b"".join(p + b"\xff" for p in pieces), dtype=np.uint8)
    sizes = np.array(list(map(len, pieces)))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    owner = np.repeat(owners, sizes + 1)
    whole = np.zeros(len(codes), dtype=bool)
    for b, size in zip(begins, sizes, strict=True):
        whole[b:b + size - LENGTH + 1] = True
    order = suffix_array(codes)
    same = common_prefix_reaches(codes, order, LENGTH)
    starts = np.flatnonzero(~same)
    smallest = np.minimum.reduceat(np.where(whole[order], owner[order], LAST), starts)
    result = np.empty(len(codes), dtype=np.int64)
    result[order] = np.repeat(smallest, np.diff(np.append(starts, len(order))))
    return [result[b:b + size - LENGTH + 1] for b, size in zip(begins, sizes, strict=True)]


ANSWER = np.dtype([("number", "i4"), ("low", "i4"), ("high", "i4"), ("owner", "i8")])


def compared(rows: pd.DataFrame) -> pd.DataFrame:
    """For every group (part), which windows of its stretches an earlier document has, and the first that does."""
    blocks: list[bytes] = []
    for sizes, packed in zip(rows.sizes, rows.pieces, strict=True):
        ends = np.cumsum(np.frombuffer(sizes, dtype=np.int32), dtype=np.int64)
        data = pa.decompress(packed, decompressed_size=int(ends[-1]), codec="zstd", asbytes=True)
        blocks += [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
    known: dict[bytes, int] = {}
    code = np.array([known.setdefault(piece, len(known)) for piece in blocks], dtype=np.int64)
    low, high = _numbers(rows.low, np.int64), _numbers(rows.high, np.int64)
    owner, latest = np.full(len(known), LAST), np.full(len(known), -LAST)
    np.minimum.at(owner, code, low)
    np.maximum.at(latest, code, high)
    once = list(known)
    # All windows of a stretch have one key, so its first tells.
    ends = np.cumsum(list(map(len, once)))
    keys = window_keys(b"".join(once))[np.append(0, ends[:-1])]
    # All copies of a key's only stretch are whole, so its first owner has every string in it.
    several = pd.Series(keys).duplicated(keep=False).to_numpy()
    found = [(i, 0, len(once[i]) - LENGTH + 1, owner[i]) for i in np.flatnonzero(~several & (owner < latest)).tolist()]
    mixed = np.flatnonzero(several)
    if len(mixed):
        for i, first in zip(mixed.tolist(), first_owners([once[i] for i in mixed], owner[mixed]), strict=True):
            cuts = np.concatenate([[0], _runs(first)[1:], [len(first)]]).tolist()
            found += [(i, a, b, first[a]) for a, b in zip(cuts, cuts[1:], strict=False) if first[a] < latest[i]]
    groups = np.repeat(rows.group.to_numpy(), rows.sizes.map(len).to_numpy() // 4)
    asked = pd.DataFrame({"code": code, "part": groups, "number": _numbers(rows.numbers, np.int32), "latest": high})
    told = asked.merge(pd.DataFrame(found, columns=["code", "low", "high", "owner"]).astype("int64"), "inner", "code")
    told = told[told.owner < told.latest]
    answers = np.empty(len(told), dtype=ANSWER)
    for name in ANSWER.names:
        answers[name] = told[name]
    return pd.DataFrame(_packed(told.part.to_numpy(), {"answers": answers}))


def repeated_spans(places: Places, answers: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """The maximal runs of bytes that each row loses, by row key."""
    answers = answers[np.argsort(answers["number"], kind="stable")]
    begin, end = (np.searchsorted(answers["number"], places.number, side) for side in ("left", "right"))
    place = np.repeat(np.arange(len(begin)), end - begin)
    own = answers[np.arange(len(place)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[place]]
    lost = own["owner"] < places.doc_id[place]
    place, own = place[lost], own[lost]
    spans = pd.DataFrame({"row_key": places.row_key[place], "start": places.first[place] + own["low"],
                          "end": places.first[place] + own["high"] + LENGTH - 1}).sort_values(["row_key", "start"])
    reach = spans.groupby("row_key").end.cummax().groupby(spans.row_key).shift(fill_value=-1)
    run = (spans.start > reach).cumsum()
    merged = spans.groupby(run).agg({"row_key": "first", "start": "min", "end": "max"})
    runs: dict[int, list[tuple[int, int]]] = {}
    for row_key, a, b in merged.itertuples(index=False):
        runs.setdefault(row_key, []).append((a, b))
    return runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, the removed runs and the remaining bytes (kept) of every row."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, tasks = 1 + total // GROUP_BYTES, 1 + total // TASK_BYTES
    keys = cut_lineage(shared_keys(keyed, total, groups))
    # Both readers group the same columns, so that Spark shuffles the texts once for the two.
    texts = keyed.withColumn("part", F.pmod("row_key", F.lit(groups))).groupBy("part")

    def cut(texts: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        names = ["part", "numbers", "sizes", "low", "high", "pieces"]
        rows = pd.DataFrame(list(distinct_pieces(Places(texts, keys), tasks)), columns=names)
        return rows.assign(group=texts.part.iloc[0] if len(texts) else 0)

    def removed(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        told = known.answers.notna()
        runs = repeated_spans(Places(texts, known[~told]), _numbers(known.answers[told], ANSWER))
        lost = [runs.get(k, []) for k in texts.row_key]
        kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in r)], [*(s for s, _ in r), len(t)], strict=True))
                for t, r in zip(texts.data, lost, strict=True)]
        return pd.DataFrame({"doc_id": texts.doc_id, "n_bytes": texts.data.map(len), "kept": kept,
                             "removed": [[{"start": a, "end": b} for a, b in r] for r in lost]})

    pieces = texts.cogroup(keys.groupBy("part")).applyInPandas(
        cut, "part long, group long, numbers binary, sizes binary, low binary, high binary, pieces binary")
    answers = pieces.groupBy("part").applyInPandas(compared, "part long, answers binary")
    known = keys.unionByName(answers, allowMissingColumns=True)
    rows = texts.cogroup(known.groupBy("part")).applyInPandas(
        removed, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document of the table loses to earlier ones."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
