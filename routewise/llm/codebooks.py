"""Compress vectors to short codes with codebooks trained where their members lie.

Vectors become integers and are cut into equal parts.  Each position has a
codebook whose entries are refined by Lloyd's algorithm.  Parts are dealt out
by (position, entry, salt) once; from then on the partitions that hold an
entry's members sum them up, and after each round only the parts that change
their entry travel.  The codebooks themselves are small: their size depends on
the vector's length and the number of entries, never on the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import finite_vectors, integer_vectors, settled, stored

SALTS = 16  # partitions an entry's members may be dealt to


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part (the lowest among equals) and the squared distance."""
    distance = (parts * parts).sum(axis=1)[:, None] - 2 * parts @ entries.T + (entries * entries).sum(axis=1)
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(parts)), index]


def _members(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """Every part of the vectors with its entry; equal parts of a batch are one row with a ``weight``."""
    positions, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = integer_vectors(batch[column], positions * width)
            for position in range(positions if len(rows) else 0):
                parts, weight = np.unique(rows[:, position * width:(position + 1) * width], axis=0, return_counts=True)
                entry = nearest(parts, books[position])[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(parts), position, np.int32)), pa.array(entry.astype(np.int32)),
                     pa.ListArray.from_arrays(np.arange(0, parts.size + 1, width, np.int32), pa.array(parts.astype(np.int32).reshape(-1))),
                     pa.array(weight)], ["position", "entry", "part", "weight"])

    return vectors.select(column).mapInArrow(run, "position int, entry int, part array<int>, weight long")


def _at_their_entry(parts: DataFrame) -> DataFrame:
    """Send each part to the partition that owns its entry and salt."""
    return parts.repartition("position", "entry", F.pmod(F.xxhash64("part"), F.lit(SALTS)))


def _moved(members: DataFrame, books: np.ndarray) -> DataFrame:
    """``members`` with the entry each is nearest to now, ``next``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch["position"].to_numpy()
            parts = batch["part"].flatten().to_numpy().reshape(-1, books.shape[2]).astype(np.float64)
            following = np.zeros(len(position), np.int32)
            for own in np.unique(position):
                here = position == own
                following[here] = nearest(parts[here], books[own])[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(following)], [*batch.schema.names, "next"])

    return members.select("position", "entry", "part", "weight").mapInArrow(run, "position int, entry int, part array<int>, weight long, next int")


def _refined(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its members, rounded down; entries without members stay."""
    sums = members.groupBy("position", "entry").agg(
        F.sum("weight").alias("weight"), *[F.sum(F.col("part")[i] * F.col("weight")).alias(f"sum_{i}") for i in range(books.shape[2])])
    books = books.copy()
    for position, entry, weight, *total in sums.collect():  # at most one row per entry
        books[position, entry] = [value // weight for value in total]
    return books


def train_codebooks(vectors: DataFrame, column: str, order: list, positions: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as an array of (position, entry, component).

    They start as the parts of the first ``entries`` vectors by ``order`` and
    are refined ``rounds`` times.  ``vectors`` must hold finite vectors only.
    Vectors that are too short count as if zeros followed.  No vectors give
    codebooks without entries.
    """
    length = vectors.agg(F.max(F.size(column))).first()[0] or 0
    width = max(1, -(-length // positions))
    first = vectors.orderBy(*order, column).select(F.col(column).cast("array<double>")).limit(entries).toArrow()
    books = integer_vectors(first[0].combine_chunks(), positions * width).reshape(-1, positions, width).transpose(1, 0, 2)
    members = None
    for _ in range(rounds if first.num_rows else 0):
        if members is None:
            members = settled(_at_their_entry(_members(vectors, column, books)))
        else:
            checked = settled(_moved(members, books))
            stay = checked.where("next = entry").drop("next")
            travel = checked.where("next <> entry").withColumn("entry", F.col("next")).drop("next")
            members = stay.unionByName(_at_their_entry(travel))
        books = _refined(members, books)
    return books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by position, entry and component, joined by commas."""
    return hashlib.sha256(",".join(str(int(value)) for value in books.reshape(-1)).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits per position) and ``error`` (squared distance to what the code stands for) in place of the vector.

    Up to 256 entries fit a code.  Other columns stay.
    """
    positions, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has two hex digits per position, so at most 256 entries")
    kept = [name for name in vectors.columns if name not in (column, "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = integer_vectors(batch[column], positions * width)
            code, error = np.zeros((len(rows), positions), np.uint8), np.zeros(len(rows))
            for position in range(positions if len(rows) else 0):
                code[:, position], off = nearest(rows[:, position * width:(position + 1) * width], books[position])
                error += off
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], pa.array([own.tobytes().hex() for own in code], pa.string()),
                                              pa.array(error.astype(np.int64))], [*kept, "code", "error"])

    schema = vectors.select(*kept).schema.add("code", "string").add("error", "long")
    return vectors.select(*kept, column).mapInArrow(run, schema)


def compress_vectors(rows: DataFrame, column: str = "embedding", key: str = "vec_id", label: str = "label",
                     positions: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """A short code for every vector of ``rows``, with the loss by vector and by label.

    Rows whose vector is null or holds null or non-finite components are left
    out.  Returns ``key``, ``code``, ``error``, ``label_error`` (sum over the rows of
    equal labels; null labels form one group) and ``codebooks_sha256``.  Training
    starts from the smallest keys, null keys last, equal ones by vector.
    Repeated rows stay repeated; no usable vectors give an empty result.
    Components beyond ±16,384 count as that.
    """
    vectors = finite_vectors(rows.select(F.col(key).alias("key"), F.col(label).alias("group"), F.col(column).alias("vector")), "vector")
    books = train_codebooks(vectors, "vector", [F.col("key").asc_nulls_last()], positions, entries, rounds)
    coded = stored(encode_vectors(vectors, "vector", books))
    losses = coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(losses, F.col("group").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")))
