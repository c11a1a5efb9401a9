"""Mine hard negatives with Fagin's threshold algorithm.

The rows are dealt into shards of a limited size.  Each shard holds one list
per dimension, sorted by that component.  For an anchor the lists are read
from the end that its component's sign favours; every row met is scored in
full.  The scores at the frontier of the lists bound what no list has shown
yet, so the search ends as soon as that bound lies below the last place of
each window.  Anchors pass by every shard in batches; what the shards find is
ranked once more over all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.shared import finite_vectors, integer_vectors, settled, stored

SHARD_ROWS = 16384
FIRST_DEPTH = 64  # entries read from each list before the bound is looked at for the first time
NO_LIMIT = np.iinfo(np.int64).max


class SortedLists:
    """The rows of a shard, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.sort(vectors, axis=0).T

    def best(self, anchor: np.ndarray, fits: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the first ``count`` fitting rows in each window of scores.

        Higher scores come first, ties by smaller id.
        """
        dims = np.flatnonzero(anchor)
        rising = anchor[dims] < 0
        total = len(self.ids)
        scores, unseen = np.full(total, -np.inf), np.ones(total, bool)
        depth, step = 0, FIRST_DEPTH
        while True:
            end = min(depth + step, total)
            met = np.zeros(total, bool)
            met[self.order[dims[rising], depth:end]] = True
            met[self.order[dims[~rising], total - end:total - depth]] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            left = np.count_nonzero(unseen)
            if left <= (end - depth) * len(dims) or end == total:  # fewer rows than the next reads: score them at once
                new = np.concatenate([new, np.flatnonzero(unseen)])
                left = 0
            # Reading all rows in their order is faster than picking most of them.
            scores[new] = (self.vectors @ anchor)[new] if 2 * len(new) > total else self.vectors[new] @ anchor
            frontier = np.where(rising, self.values[dims, end - 1], self.values[dims, total - end])
            bound = frontier @ anchor[dims]
            able = np.where(fits, scores, -np.inf)
            found = [able[(able >= low) & (able <= high)] for low, high in zip(lows, highs)]
            if not left or all(bound < low or (len(own) >= count and np.partition(own, -count)[-count] > bound) for own, low in zip(found, lows)):
                break
            depth, step = end, 3 * end
        places = []
        for low, high in zip(lows, highs):
            own = np.flatnonzero((able >= low) & (able <= high))
            if len(own) > count:
                own = own[able[own] >= np.partition(able[own], -count)[-count]]
            own = own[np.lexsort((self.ids[own], -able[own]))[:count]]
            places.append((own, able[own].astype(np.int64)))
        return places


def _searched(rows: DataFrame, anchors: DataFrame, shards: int, length: int, schema: str,
              search: Callable[[SortedLists, np.ndarray, np.ndarray, dict, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Let every anchor pass by every shard; ``search`` gives the result rows of one anchor in one shard."""
    extra = [name for name in anchors.columns if name not in rows.columns]
    passing = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("anchor"))
    resident = rows.select("*", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("anchor"))
    names = [part.split()[0] for part in schema.split(", ")]
    types = rows.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, lists, shard = [], None, None
        for batch in batches:
            places, is_anchor = batch["shard"].to_numpy(), batch["anchor"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (is_anchor[1:] != is_anchor[:-1]), True]) if len(places) else []
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, end - start)
                if places[start] != shard:
                    waiting, lists, shard = [], None, places[start]
                if not is_anchor[start]:
                    waiting.append(part)
                    continue
                if lists is None and waiting:
                    held = pa.Table.from_batches(waiting).combine_chunks()
                    own = [held[name].to_numpy() for name in ("row", "label")]
                    lists = SortedLists(held["id"].to_numpy(), integer_vectors(held["vector"].combine_chunks(), length))
                if lists is not None:
                    vectors = integer_vectors(part["vector"], length)
                    found = [row for anchor, vector in zip(part.drop_columns(["vector"]).to_pylist(), vectors)
                             for row in search(lists, *own, anchor, vector)]
                    columns = zip(*found) if found else [[] for _ in names]
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return (resident.unionByName(passing, allowMissingColumns=bool(extra)).repartition("shard").sortWithinPartitions("shard", "anchor")
            .mapInArrow(run, types))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each anchor and positive, rows of other labels that score nearly as high as the positive.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; rows for which
    ``is_anchor`` holds are anchors.  Components count as whole 256ths, rounded
    down; a score is the inner product of two vectors.  An anchor's positives
    are the ``positives`` best other rows of its label.  Its negatives for a
    positive are the ``negatives`` best rows of other labels that score ``low``
    to ``high`` per cent of the positive.  Higher scores come first, ties by
    smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, a null
    vector, or null or non-finite components take no part.  Of repeated ids each row
    counts by itself.  An empty table gives an empty result.  Components beyond
    ±16,384 count as that.
    """
    usable = finite_vectors(rows.where("vec_id is not null and label is not null"), "embedding")
    rows = stored(usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
                                F.coalesce(is_anchor, F.lit(False)).alias("chosen"), F.monotonically_increasing_id().alias("row")))
    count, length = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(1, -(-count // shard_rows))
    anchors, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")

    def alike(lists, places, labels, anchor, vector):
        fits = (labels == anchor["label"]) & (places != anchor["row"])
        for own, scores in lists.best(vector, fits, [-NO_LIMIT], [NO_LIMIT], positives):
            yield from ((anchor["row"], int(lists.ids[at]), int(score)) for at, score in zip(own, scores))

    def unlike(lists, places, labels, anchor, vector):
        pairs = [(pair["id"], pair["score"]) for pair in anchor["positives"]]
        lows, highs = [-(-low * score // 100) for _, score in pairs], [high * score // 100 for _, score in pairs]
        for place, ((positive, goal), (own, scores)) in enumerate(zip(pairs, lists.best(vector, labels != anchor["label"], lows, highs, negatives))):
            yield from ((anchor["row"], anchor["id"], place, positive, goal, int(lists.ids[at]), int(score)) for at, score in zip(own, scores))

    found = _searched(rows, anchors, shards, length, "row long, id long, score long", alike)
    first = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    best = (found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    asking = settled(anchors.join(best, "row"))
    found = _searched(rows, asking, shards, length, "row long, anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long", unlike)
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
