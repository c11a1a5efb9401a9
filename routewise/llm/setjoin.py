"""Group documents whose sets of word shingles overlap, by chosen paths of minwise tokens.

Every distinct set of shingles gets minwise tokens: the smallest hash of its
shingles under many hash functions.  Two sets share such a token with a
probability equal to their Jaccard similarity.  Several independent trees
branch the sets by tokens, but only nodes that are still crowded branch again.
Members of small nodes are compared side by side, first by a byte of each
token, then, if that leaves them in question, by their full sets.  The number
of trees follows from the recall asked for.

Sets that no path tells apart are first dealt out at random, which links most
of a large group of near copies.  Those that remain outside the largest group
of their node are then compared with every member of the node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import connected_components, settled, slices, stored, whole_groups

SEED = 42
TOKENS = 128  # minwise tokens of a set
DEPTH = 3  # tokens on the longest path of a tree
CROWDED = 1024  # members a node may have to be compared side by side
DOUBT = 4.0  # standard deviations an estimate may lie below the similarity asked for


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Letters A-Z are lower-cased; words are separated by ASCII white space.
    Fewer words than ``size`` form one shingle, no words an empty set.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(word.lower(), SEED) for word in distinct], np.uint64)
    lengths = np.array([len(word) for word in distinct], np.int64)
    codes = coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
    for start, end in zip(ends[:-1], ends[1:]):
        own = codes[start:end]
        own = own[lengths[own] > 0]  # white space at either end leaves an empty word
        word = hashes[own]
        width = min(size, len(own))
        mixed = word[:len(own) - width + 1] if width else word
        for step in range(1, width):
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word[step:len(own) - width + 1 + step]
        mixed = np.sort(mixed)
        yield mixed[np.r_[True, mixed[1:] != mixed[:-1]]] if len(mixed) else mixed


def digest(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a set; none for the empty set."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _describe(docs: DataFrame, size: int, trees: int) -> DataFrame:
    """For every document the size and digest of its set, the paths of all trees and a byte of each token."""
    factors = np.random.default_rng(SEED).integers(0, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, paths, sketches = [], [], [], []
            for shingles in shingle_sets(batch["text"], size):
                tokens = np.zeros(TOKENS, np.uint32)
                if len(shingles):
                    # Parts of a long set, so that memory does not follow its length.
                    tokens = np.min([((shingles[at:at + 4096, None] * factors) >> np.uint64(32)).min(axis=0)
                                     for at in range(0, len(shingles), 4096)], axis=0).astype(np.uint32)
                counts.append(len(shingles))
                digests.append(digest(shingles))
                paths.append(tokens[:trees * DEPTH].view(np.int32))
                sketches.append(tokens.astype(np.uint8).tobytes())
            steps = pa.array(np.concatenate(paths), pa.int32())
            per_tree = pa.ListArray.from_arrays(np.arange(0, len(steps) + 1, DEPTH, np.int32), steps)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, len(per_tree) + 1, trees, np.int32), per_tree), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "paths", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, paths array<array<int>>, sketch binary")


def _nodes(sets: DataFrame) -> DataFrame:
    """The small node each set reaches in each tree: ``node``, ``crowd``, ``set_id``, ``n_shingles`` and ``sketch``.

    ``crowd`` names the node whose members no path told apart, if there were too many to compare at once.
    """
    rows = (sets.select("set_id", "n_shingles", "sketch", F.posexplode("paths").alias("tree", "path"))
            .withColumn("node", F.xxhash64("tree", F.col("path")[0])))
    for level in range(1, DEPTH + 1):
        # Stored, so that Spark knows the size: few crowded nodes are sent to the rows, not the rows to them.
        crowded = stored(rows.groupBy("node").count().where(F.col("count") > CROWDED))
        # Sets that no path tells apart resemble each other; every tree deals them out anew.
        branch = F.col("path")[level] if level < DEPTH else F.pmod(F.xxhash64("set_id", "tree"), F.ceil(F.col("count") / CROWDED))
        rows = (rows.join(crowded, "node", "left").withColumn("crowd", F.when(F.col("count").isNotNull(), F.col("node")))
                .withColumn("node", F.when(F.col("count").isNull(), F.col("node")).otherwise(F.xxhash64("node", branch))).drop("count"))
    return rows.select("node", "crowd", "set_id", "n_shingles", "sketch")


def _left_over(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes in which every set outside the largest group of its crowd meets all members of that crowd."""
    members = stored(nodes.where("crowd IS NOT NULL").drop("node").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .withColumn("root", F.coalesce("root", "set_id")))
    groups = members.groupBy("crowd", "root").count()
    # One row per crowd with sets outside its largest group, each dealt into shares and all its members into parts.
    crowds = stored(groups.groupBy("crowd").agg(F.max_by("root", F.struct("count", "root")).alias("largest"),
                                                F.sum("count").alias("all"), F.max("count").alias("most")).where("all > most")
                    .select("crowd", "largest", F.ceil(F.col("all") / CROWDED).alias("parts"),
                            F.ceil((F.col("all") - F.col("most")) / CROWDED).alias("shares")))
    dealt = (members.join(crowds, "crowd").withColumn("outside", F.col("root") != F.col("largest"))
             .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn("share", F.pmod(F.xxhash64("set_id", F.lit(1)), "shares")))
    outside = dealt.where("outside").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    every = (dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .where("NOT outside OR met != share").withColumn("share", F.col("met")).drop("met"))  # else it is there already
    return outside.unionByName(every).select(F.xxhash64("crowd", "share", "part").alias("node"), "set_id", "n_shingles", "sketch")


def spanning_links(sizes: np.ndarray, percent: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets which steps of ``near`` pairs connect.

    ``sizes`` ascends.  ``near(i, others)`` tells which of ``others`` resemble
    set ``i``; it is asked only about sets of a possible size that no link
    connects with ``i`` yet, so n alike sets give n - 1 links.
    """
    label, links = np.arange(len(sizes)), []
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i, end in enumerate(ends.tolist()):
        others = np.flatnonzero(label[i + 1:end] != label[i]) + i + 1
        if len(others):
            found = others[near(i, others)]
            groups, firsts = np.unique(label[found], return_index=True)
            for group, first in zip(groups, firsts):
                links.append((i, int(found[first])))
                label[label == group] = label[i]
    return links


def _in_question(nodes: DataFrame, percent: int) -> DataFrame:
    """Groups of sets that may be linked: ``cluster`` and ``set_id``, each group once."""
    share = percent / 100
    least = TOKENS * share - DOUBT * (TOKENS * share * (1 - share)) ** 0.5

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "node"):
            frame = frame[frame["node"].duplicated(keep=False)].sort_values(["node", "n_shingles", "set_id"])
            ids, sizes = frame["set_id"].to_numpy(), frame["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(-1, TOKENS)
            starts = np.flatnonzero(np.r_[True, np.diff(frame["node"].to_numpy()) != 0, True]) if len(frame) else np.zeros(1, int)
            clusters, members = [], []
            for start, end in zip(starts[:-1], starts[1:]):
                own = sketches[start:end]
                links = spanning_links(sizes[start:end], percent,
                                       lambda i, others: np.bitwise_count((own[others] == own[i]).view(np.uint64)).sum(axis=1) >= least)
                groups = {}
                for a, b in links:
                    a, b = groups.get(a, {a}), groups.get(b, {b})
                    both = a | b
                    groups.update(dict.fromkeys(both, both))
                for group in {id(group): group for group in groups.values()}.values():
                    its = np.sort(ids[start:end][list(group)])
                    members.append(its)
                    clusters.append(np.full(len(its), xxhash.xxh64_intdigest(its.tobytes()), np.uint64))
            empty = np.zeros(0, np.int64)
            yield pd.DataFrame({"cluster": np.concatenate([empty.view(np.uint64), *clusters]).view(np.int64), "set_id": np.concatenate([empty, *members])})

    return (nodes.repartition("node").sortWithinPartitions("node")
            .mapInPandas(run, "cluster long, set_id long").distinct())


def _confirmed(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets of one cluster whose full sets are similar enough."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cluster"):
            for _, group in frame.groupby("cluster", sort=False):
                found = {}
                for own, name, shingles in zip(group["set_id"], group["digest"], shingle_sets(pa.array(group["text"], pa.string()), size)):
                    if digest(shingles) == name:  # another text may stand under the same document id
                        found[own] = shingles
                ids = np.array(sorted(found, key=lambda own: (len(found[own]), own)), np.int64)
                sizes = np.array([len(found[own]) for own in ids], np.int64)
                shared, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found.values()]), return_counts=True)
                shared = shared[counts > 1]
                held = np.zeros((len(ids), ceil(len(shared) / 64) * 8), np.uint8)
                for row, own in enumerate(ids):
                    bits = np.packbits(np.isin(shared, found[own], assume_unique=True))
                    held[row, :len(bits)] = bits
                held = held.view(np.uint64)

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    common = np.bitwise_count(held[others] & held[i]).sum(axis=1, dtype=np.int64)
                    return 100 * common >= percent * (sizes[i] + sizes[others] - common)

                links = np.array(spanning_links(sizes, percent, near), np.int64).reshape(-1, 2)
                yield pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return (texts.repartition("cluster").sortWithinPartitions("cluster")
            .mapInPandas(run, "a long, b long").distinct())


def similar_set_groups(docs: DataFrame, size: int = 2, percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest ``doc_id`` that links lead to, its own included) and ``kept``
    (whether that is the document itself), one row per row of ``docs``.  A pair
    of exactly the similarity asked for is found with a probability of at least
    ``recall``, more similar ones more often; what is found is confirmed on the
    full sets.

    Null and empty texts have an empty set and are linked with nothing.
    Repeated rows stay repeated and share a component.  A null ``doc_id`` never
    names a component that has another id.  An empty table gives an empty result.
    """
    trees = ceil(log(1 - recall) / log(1 - (percent / 100) ** DEPTH))
    if not 0 < trees * DEPTH <= TOKENS:
        raise ValueError("this recall needs more tokens than a set has")
    described = stored(_describe(docs, size, trees))
    sets = stored(described.where("n_shingles > 0").groupBy("digest")
                  .agg(F.min("doc_id").alias("first_id"), *[F.first(name).alias(name) for name in ("n_shingles", "paths", "sketch")])
                  .withColumn("set_id", F.monotonically_increasing_id()))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def links(nodes: DataFrame) -> DataFrame:
        members = settled(_in_question(nodes, percent)).join(sets.select("set_id", "digest", "first_id"), "set_id")
        return _confirmed(texts.join(members, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("cluster", "set_id", "digest", "text"), size, percent)

    nodes = _nodes(sets)
    roots = connected_components(links(nodes.drop("crowd")))
    if not nodes.where("crowd IS NOT NULL").isEmpty():
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a != b")
        roots = connected_components(known.unionByName(links(_left_over(nodes, roots))))
    roots = roots.withColumnRenamed("node", "set_id")
    linked = settled(sets.select("set_id", "digest", "first_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(lowest, "root").select("digest", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (described.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
