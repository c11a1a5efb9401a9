"""SimHash fingerprints, links within a Hamming radius, and near-duplicate groups.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits are found exactly: two fingerprints within the radius
agree on at least two of ``radius + 2`` bit blocks, so they meet in a shard
named by two blocks and their values.  A vantage-point tree searches each
shard; its triangle bounds skip the branches that cannot hold a neighbour.
Only links that join two groups for the first time leave a shard, so a dense
group of n fingerprints gives n - 1 links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import connected_components, settled, slices, stored, text_bytes

SEED = 42
LEAF = 64
SMALL_SHARD = 8


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words joined by one space.

    Fewer words than ``size`` give one hash of the whole sequence, no words none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The 64 bits that are set in more than half of ``hashes``; none give 0."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[start:start + (1 << 16)])
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_documents(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Columns ``doc_id`` and ``fp`` (the fingerprint as a signed long), one row per input row.

    Letters A-Z are lower-cased; words are separated by ASCII white space.
    Null and empty texts get fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [simhash(shingle_hashes(text.lower().split(), shingle)) for text in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


class VantageTree:
    """Fingerprints split by their Hamming distance to vantage points.

    ``take`` removes and returns what lies within a radius of a fingerprint.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.left = points, len(points)
        self.inner = self.outer = None
        if len(points) > LEAF:
            distance = np.bitwise_count(points ^ points[0])
            self.middle = int(np.median(distance))
            near = distance <= self.middle
            if not near.all():
                self.vantage, self.points = points[0], None
                self.inner, self.outer = VantageTree(points[near]), VantageTree(points[~near])

    def take(self, point: np.uint64, radius: int) -> list[np.ndarray]:
        if not self.left:
            return []
        if self.inner is None:
            near = np.bitwise_count(self.points ^ point) <= radius
            found = self.points[near]
            self.points = self.points[~near]
            self.left = len(self.points)
            return [found]
        distance = int(np.bitwise_count(self.vantage ^ point))
        found = []
        if distance - radius <= self.middle:
            found += self.inner.take(point, radius)
        if distance + radius > self.middle:
            found += self.outer.take(point, radius)
        self.left = self.inner.left + self.outer.left
        return found


def spanning_links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all ``points`` (distinct) connected by steps within ``radius``."""
    tree, sources, targets = VantageTree(points), [], []
    for seed in points:
        waiting = [seed]
        tree.take(seed, 0)
        while waiting and tree.left:
            point = waiting.pop()
            for found in tree.take(point, radius):
                sources.append(np.full(len(found), point))
                targets.append(found)
                waiting.extend(found)
        if not tree.left:
            break
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def _shard_links(shards: np.ndarray, points: np.ndarray, radius: int) -> pd.DataFrame:
    """Links inside each run of equal ``shards``; small runs are compared side by side."""
    starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
    sizes = np.diff(np.r_[starts, len(shards)])
    small = np.repeat(sizes <= SMALL_SHARD, sizes)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    some, its = points[small], shards[small]
    for step in range(1, SMALL_SHARD):
        near = (its[step:] == its[:-step]) & (np.bitwise_count(some[step:] ^ some[:-step]) <= radius)
        a.append(some[:-step][near])
        b.append(some[step:][near])
    for start, size in zip(starts[sizes > SMALL_SHARD], sizes[sizes > SMALL_SHARD]):
        x, y = spanning_links(points[start:start + size], radius)
        a.append(x)
        b.append(y)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def fingerprint_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of column ``fp``.

    Two fingerprints are connected by the links exactly if steps of at most
    ``radius`` differing bits lead from one to the other.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [(int(low), (1 << int(high - low)) - 1) for low, high in zip(edges, edges[1:])]

    def part(low: int, mask: int):
        return F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(mask).cast("long"))

    pairs = list(combinations(blocks, 2))
    # The pair's number stands above its two block values (64 bits in all suffice from radius 2 on).
    keys = F.array(*[F.xxhash64(F.lit(i), part(*x), part(*y)) for i, (x, y) in enumerate(pairs)])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards, points = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for frame in frames:
            shards = np.concatenate([shards, frame["shard"].to_numpy()])
            points = np.concatenate([points, frame["fp"].to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            if cut:
                yield _shard_links(shards[:cut], points[:cut], radius)
                shards, points = shards[cut:], points[cut:]
        if len(shards):
            yield _shard_links(shards, points, radius)

    return (fingerprints.select("fp").distinct().select("fp", F.explode(keys).alias("shard"))
            .repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(run, "a long, b long").distinct())


def _grouped(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every document, and ``fp``, ``root`` and ``component_id`` of every distinct fingerprint.

    ``root`` is one fingerprint of each group, the same for all its members.
    """
    prints = settled(fingerprint_documents(docs, shingle))
    firsts = settled(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(firsts, radius)).withColumnRenamed("node", "fp")
    rooted = firsts.join(roots, "fp")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("lowest"))
    linked = rooted.join(lowest, "root").select("fp", "root", "lowest")
    return prints, firsts.join(linked, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), F.coalesce("lowest", "first_id").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Columns ``doc_id``, ``fp`` and ``component_id``, one row per row of ``docs``.

    Documents whose fingerprints are linked by steps of at most ``radius``
    differing bits share ``component_id``, the smallest ``doc_id`` among them.
    Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated; an empty table gives an empty result; a null
    ``doc_id`` never names a group that has another id.
    """
    prints, groups = _grouped(docs, shingle, radius)
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    All columns are kept.  Of rows that repeat a ``doc_id`` one stays.  Rows
    whose ``doc_id`` is null count as documents of their own; one stays of each
    group that has no other id.
    """
    prints, members = _grouped(docs, shingle, radius)
    if not prints.where("doc_id is null").isEmpty():
        members = settled(members)
        nameless = stored(docs.where("doc_id is null").withColumn("_row", F.monotonically_increasing_id()))
        chosen = (fingerprint_documents(nameless.select(F.col("_row").alias("doc_id"), "text"), shingle)
                  .join(members.where("component_id is null and fp = root"), "fp").groupBy("fp").agg(F.min("doc_id").alias("_row")))
        return _keep_named(docs, prints, members).unionByName(nameless.join(chosen, "_row", "left_semi").drop("_row"))
    return _keep_named(docs, prints, members)


def _keep_named(docs: DataFrame, prints: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their group, each id once."""
    groups = settled(prints.join(members, "fp").where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies")))
    single = docs.join(groups.where("copies = 1").select("doc_id"), "doc_id", "left_semi")
    if groups.where("copies > 1").isEmpty():
        return single
    repeated = docs.join(groups.where("copies > 1").select("doc_id"), "doc_id", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id"]))
