"""Find documents that contain passages of a benchmark.

Windows as long as a benchmark item slide over each document.  The SimHash of
every window that shares a word shingle with an item is looked up among the
items' fingerprints: cut into ``radius + 1`` bit blocks, two fingerprints
within the radius agree on at least one block.  What is found is verified by
the exact weighted Jaccard similarity of the two shingle multisets.  Windows
that share no shingle with an item have similarity 0 and need no fingerprint.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import settled, slices, text_bytes, union_all
from routewise.llm.simhash import shingle_hashes, simhash

#: Items held by a task at a time; a larger benchmark is worked off in such blocks.
BLOCK = 20_000


class BenchmarkIndex:
    """Shingles and fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, radius: int):
        self.shingle, self.radius = shingle, radius
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(low), np.uint64((1 << int(high - low)) - 1)) for low, high in zip(edges, edges[1:])]
        self.items, self.prints = [], []
        self.holders = defaultdict(set)  # lengths, in shingles, of the items that hold a shingle
        self.short = defaultdict(lambda: defaultdict(list))  # items of fewer words than a shingle: length, hash
        self.buckets = defaultdict(list)  # items by length, block and the block's value
        for item_id, text in items:
            words = (text or "").encode().lower().split()
            hashes = shingle_hashes(words, shingle)
            if not len(hashes):
                continue
            if len(words) < shingle:
                self.short[len(words)][int(hashes[0])].append(item_id)
                continue
            number, fingerprint = len(self.items), np.uint64(simhash(hashes))
            self.items.append((item_id, Counter(hashes.tolist()), len(hashes)))
            self.prints.append(fingerprint)
            for value in set(hashes.tolist()):
                self.holders[value].add(len(hashes))
            for block, (low, mask) in enumerate(self.blocks):
                self.buckets[len(hashes), block, int(fingerprint >> low & mask)].append(number)
        self.known = np.array(sorted(self.holders), np.uint64)
        self.prints = np.array(self.prints, np.uint64)

    def matches(self, text: bytes, threshold: float) -> list[tuple[int, float, int]]:
        """Items found in a text: id, best similarity and the first word of the best window."""
        words = text.lower().split()
        best: dict[int, tuple[float, int]] = {}
        for length, wanted in self.short.items():
            for start, value in enumerate(shingle_hashes(words, length).tolist() if len(words) >= length else []):
                for item_id in wanted.get(value, ()):
                    best.setdefault(item_id, (1.0, start))
        hashes = shingle_hashes(words, self.shingle)
        if len(words) >= self.shingle and len(self.known):
            place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            hits = np.flatnonzero(self.known[place] == hashes)
            starts = defaultdict(set)
            for hit in hits.tolist():
                for size in self.holders[int(hashes[hit])]:
                    # At a document's ends a window is as long as the text allows.
                    starts[size].update(range(max(0, hit - size + 1), min(hit, max(0, len(hashes) - size)) + 1))
            for size, at in starts.items():
                self._compare(hashes, size, np.array(sorted(at)), threshold, best)
        return [(item_id, similarity, start) for item_id, (similarity, start) in sorted(best.items())]

    def _compare(self, hashes: np.ndarray, size: int, starts: np.ndarray, threshold: float, best: dict) -> None:
        for part in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
            low, high = int(part[0]), min(int(part[-1]) + size, len(hashes))
            bits = np.unpackbits(hashes[low:high].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
            ends = np.minimum(part + size, len(hashes)) - low
            ones = sums[ends] - sums[part - low]
            prints = np.packbits(ones * 2 > (ends - part + low)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
            for start, end, fingerprint in zip(part.tolist(), (ends + low).tolist(), prints):
                found = {n for block, (shift, mask) in enumerate(self.blocks)
                         for n in self.buckets.get((size, block, int(fingerprint >> shift & mask)), ())}
                near = np.fromiter(found, int, len(found))
                near = near[np.bitwise_count(self.prints[near] ^ fingerprint) <= self.radius] if len(near) else near
                window = Counter(hashes[start:end].tolist()) if len(near) else None
                for number in near.tolist():
                    item_id, shingles, total = self.items[number]
                    shared = sum(min(count, shingles[value]) for value, count in window.items() if value in shingles)
                    similarity = shared / (total + end - start - shared)
                    if similarity >= threshold and similarity > best.get(item_id, (0.0, 0))[0]:
                        best[item_id] = (similarity, start)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8,
                      radius: int = 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``first_word`` of each benchmark item found in a document.

    A shingle weighs as often as it occurs.  ``first_word`` is where the most
    similar window begins.  An item of fewer words than a shingle must occur
    whole.  Null or empty texts match nothing.  With the default radius about
    one window in 6,000 of similarity 0.8 lies beyond it, none of an exact
    copy.  Repeated documents repeat their matches.
    """
    spark = docs.sparkSession
    items = settled(benchmark.select("item_id", "text").distinct())
    blocks = max(1, -(-items.count() // BLOCK))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_matches_in_block(docs, spark.sparkContext.broadcast([tuple(row) for row in rows]), shingle, threshold, radius))
    return union_all(found)


def _matches_in_block(docs: DataFrame, items, shingle: int, threshold: float, radius: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items.value, shingle, radius)
        for batch in slices(batches, "text"):
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]))
                    for match in index.matches(text, threshold)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                             ["doc_id", "item_id", "similarity", "first_word"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark item.

    Rows are told apart by a 64-bit hash of their text, so missing and repeated ids don't matter.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = settled(benchmark_matches(texts, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["_leaked"], "left_anti")
