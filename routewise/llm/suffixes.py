"""Remove byte strings that already occur in an earlier document.

Every string of 50 bytes that two documents share is found by a distributed
merge sort of suffixes.  Which suffixes are sorted depends on content alone:
each 50-byte window is represented by the smallest hash among its 32-byte
grams, and a run of windows with the same smallest gram forms one entry.  Equal
windows thus always meet.  Grams that only one document has are left out
first.  Every task sorts its entries and sends them front-coded: the length of
the prefix shared with the entry before, and the rest.  The receiving task
merges the runs with a loser tree that knows these lengths and never compares
a known prefix again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import settled, slices, text_bytes

GRAM = 32  # bytes, a multiple of 8
HEAD = 8  # bytes of the smallest gram's hash at the front of an entry


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal weight lie together, where they resemble each other."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).reshape(-1).view(kind)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def smallest_grams(text: bytes, length: int) -> np.ndarray:
    """For every window of ``length`` bytes the smallest hash of its grams."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    word = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):  # eight neighbouring bytes as one number
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    end = len(text) - GRAM + 1
    mixed = np.zeros(end, np.uint64)
    for at in range(0, GRAM, 8):
        mixed += word[at:end + at]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return _sliding(mixed, length - GRAM + 1, np.minimum)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        middle = (known + end) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            end = middle
    return known


def front_code(entries: list[tuple[bytes, int, int]]) -> dict[str, bytes]:
    """A sorted run of (string, document, position); equal strings are stored once."""
    rest, shared, sizes, counts, before = [], [], [], [], None
    for text, _, _ in entries:
        if text == before:
            counts[-1] += 1
            continue
        known = common_prefix(before, text) if before is not None else 0
        rest.append(text[known:])
        shared.append(known)
        sizes.append(len(text) - known)
        counts.append(1)
        before = text
    return {"rest": zstandard.compress(b"".join(rest), 1), "shared": packed(np.array(shared, np.int32)), "sizes": packed(np.array(sizes, np.int32)),
            "counts": packed(np.array(counts, np.int32)), "docs": packed(np.array([e[1] for e in entries], np.int64)),
            "places": packed(np.array([e[2] for e in entries], np.int64))}


def read_run(rest: bytes, shared: bytes, sizes: bytes, counts: bytes, docs: bytes, places: bytes) -> Iterator[tuple]:
    """Entries of a front-coded run: prefix shared with the one before, string, documents, positions."""
    rest, documents, positions = zstandard.decompress(rest), unpacked(docs, np.int64), unpacked(places, np.int64)
    text, at, first = b"", 0, 0
    for known, size, count in zip(*(unpacked(x, np.int32).tolist() for x in (shared, sizes, counts))):
        text = text[:known] + rest[at:at + size]
        yield known, text, documents[first:first + count], positions[first:first + count]
        at, first = at + size, first + count


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs; yields entries with the prefix they share with the entry before.

    A loser tree holds the head of every run together with the length of the
    prefix it shares with the last entry that left.  Of two heads the one that
    shares more is smaller; only if they share equally much are they compared,
    from there on.
    """
    count = len(runs)
    heads = [next(run, None) for run in runs]
    known = [0] * count
    losers = [-1] * count

    def play(run: int, node: int) -> int:
        """Carry a run's head up from ``node``; returns the winner at the top."""
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = run
                return -1
            a, b = heads[run], heads[other]
            if a is None or b is None:
                wins = b is None
            elif known[run] != known[other]:
                wins = known[run] > known[other]
            else:
                same = common_prefix(a[1], b[1], known[run])
                wins = a[1][same:same + 1] <= b[1][same:same + 1]
                known[other if wins else run] = same
            if not wins:
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(count):
        winner = max(winner, play(run, (run + count) // 2))
    shared = 0
    while heads[winner] is not None:
        yield shared, *heads[winner][1:]
        heads[winner] = next(runs[winner], None)
        known[winner] = heads[winner][0] if heads[winner] else 0
        winner = play(winner, (winner + count) // 2)
        shared = known[winner]


def earlier_strings(entries: list[tuple[bytes, np.ndarray, np.ndarray]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, starts and ends of the bytes covered by a window that an earlier document has.

    ``entries`` are the different strings around one gram, each with the documents and positions that have it.
    """
    if len(entries) == 1:
        text, docs, places = entries[0]
        later = docs > docs.min()
        yield docs[later], places[later], places[later] + len(text)
        return
    first: dict[bytes, int] = {}
    for text, docs, _ in entries:
        lowest = int(docs.min())
        for start in range(len(text) - length + 1):
            window = text[start:start + length]
            if first.get(window, lowest) >= lowest:
                first[window] = lowest
    for text, docs, places in entries:
        lowest = np.array([first[text[start:start + length]] for start in range(len(text) - length + 1)])
        edges = np.flatnonzero(np.diff(lowest)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(lowest)]):
            later = docs > lowest[start]
            if later.any():
                yield docs[later], places[later] + start, places[later] + end - 1 + length


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte ranges that an earlier, different text already has.

    Ranges may overlap.  Texts equal to an earlier one as a whole are left out, and so are those without ``doc_id``.
    """
    everything = docs.select("doc_id", "text")
    docs = everything.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    texts = settled(docs.select("doc_id", F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")))
    copies = whole_copies(texts)
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    # About one byte in 10 is a window's smallest gram; a bucket gets some million of them.
    buckets = max(1, total // 12_000_000)

    def keys_of(grams: np.ndarray) -> np.ndarray:
        """Bucket and, below it, 32 further bits of a gram's hash."""
        return (grams % np.uint64(buckets) << np.uint64(32) | grams // np.uint64(buckets) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def send_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [np.unique(keys_of(np.unique(smallest_grams(text, length)))) for text in text_bytes(batch["text"])]
            keys = np.concatenate(found)
            owners = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), [len(x) for x in found])
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            ids, owners = np.unique(owners, return_inverse=True)
            edges = np.searchsorted(keys, np.arange(buckets + 1) << 32)
            yield pa.RecordBatch.from_pylist(
                [{"bucket": b, "keys": packed((keys[i:j] & 0xFFFFFFFF).astype(np.uint32)), "owners": packed(owners[i:j].astype(np.uint32)), "ids": packed(ids)}
                 for b, (i, j) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if i < j],
                pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()), ("ids", pa.binary())]))

    def repeated(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpacked(x, np.uint32) for x in rows["keys"]])
        owners = np.concatenate([unpacked(ids, np.int64)[unpacked(x, np.uint32)] for x, ids in zip(rows["owners"], rows["ids"])])
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        same = keys[1:] == keys[:-1]
        twice = np.r_[False, same] | np.r_[same, False]
        return pd.DataFrame({"doc_id": owners[twice], "key": keys[twice].view(np.int32)})

    grams = (docs.mapInArrow(send_grams, "bucket long, keys binary, owners binary, ids binary")
             .groupBy("bucket").applyInPandas(repeated, "doc_id long, key int"))
    wanted = grams.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            runs: dict[int, list] = {}
            for doc_id, text, keys in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), batch["keys"]):
                if len(text) < length or not keys.is_valid:
                    continue
                grams = smallest_grams(text, length)
                edges = np.r_[0, np.flatnonzero(grams[1:] != grams[:-1]) + 1, len(grams)]
                grams = grams[edges[:-1]]
                known = np.isin(keys_of(grams).astype(np.uint32), keys.values.to_numpy().view(np.uint32))
                heads, grams = grams[known].astype(">u8").tobytes(), grams[known]
                for i, (start, end, bucket) in enumerate(zip(edges[:-1][known].tolist(), edges[1:][known].tolist(), (grams % np.uint64(buckets)).tolist())):
                    runs.setdefault(bucket, []).append((heads[HEAD * i:HEAD * i + HEAD] + text[start:end - 1 + length], doc_id, start))
            for bucket, entries in runs.items():
                entries.sort()
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, **front_code(entries)}], schema)

    parts = ["rest", "shared", "sizes", "counts", "docs", "places"]
    schema = pa.schema([("bucket", pa.int64()), *[(name, pa.binary()) for name in parts]])

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 3]
        group: list[tuple] = []
        for shared, text, docs_, places in merge_runs([read_run(*row) for row in rows[parts].itertuples(index=False)]):
            if shared < HEAD and group:
                found += earlier_strings(group, length)
                group = []
            if group and shared == len(text) == len(group[-1][0]) + HEAD:
                before = group[-1]
                group[-1] = before[0], np.concatenate([before[1], docs_]), np.concatenate([before[2], places])
            else:
                group.append((text[HEAD:], docs_, places))
        if group:
            found += earlier_strings(group, length)
        return pd.DataFrame(dict(zip(("doc_id", "start", "stop"), map(np.concatenate, zip(*found)))))

    # A left join of all rows, like the one that takes the strings out: Spark then shuffles the texts once for both.
    return (everything.join(wanted, "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(send_runs, "bucket long, " + ", ".join(f"{name} binary" for name in parts))
            .groupBy("bucket").applyInPandas(merged, "doc_id long, start long, stop long"))


def whole_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of documents whose text (hashes ``x`` and ``y``) equals that of a smaller ``doc_id``."""
    firsts = texts.groupBy("x", "y").agg(F.min("doc_id").alias("first"))
    return texts.join(firsts, ["x", "y"]).groupBy("doc_id").agg(F.every(F.col("doc_id") > F.col("first")).alias("copy")).where("copy").select("doc_id")


def drop_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Columns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs), one row per row of
    ``docs``.  Strings are judged on the input and don't cross documents.  Null
    and short texts lose nothing; rows that repeat a ``doc_id`` are one
    document, so they don't remove each other.  A null ``doc_id`` is never earlier.
    """
    docs = docs.select("doc_id", "text")
    long = docs.where(F.octet_length("text") >= length)
    copies = whole_copies(long.select("doc_id", F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")))
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    # A copy of a whole earlier text goes from its first byte to its last.
    whole = copies.select("doc_id", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2 ** 62).alias("stop"))).alias("spans"))
    spans = spans.unionByName(whole).withColumnRenamed("doc_id", "of_doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), batch["spans"]):
                gone = np.zeros(len(text) + 1, np.int64)
                if own.is_valid:
                    starts, stops = (own.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, np.minimum(stops, len(text)), -1)
                gone = np.cumsum(gone[:-1]) > 0
                rows.append({"doc_id": doc_id, "kept": np.frombuffer(text, np.uint8)[~gone].tobytes(), "n_bytes": len(text),
                             "n_removed": int(gone.sum()), "n_spans": int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("doc_id", pa.int64()), ("kept", pa.binary()), *[(name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")]]))

    return (docs.join(spans, docs["doc_id"] == spans["of_doc"], "left").select("doc_id", "text", "spans")
            .mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
