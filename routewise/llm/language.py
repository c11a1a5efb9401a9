"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter trigrams.  Each
language is described by a few cluster centroids, since one language can hold
quite different kinds of text; a text takes the language of the centroid with
the highest cosine and is rejected if it lies clearly farther from it than
labelled texts of that language and a similar length do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import slices

DIMENSIONS = 4096
UNKNOWN = "und"
SIZES = DIMENSIONS.bit_length()  # classes of texts by the bit length of their number of different trigrams
LEAST_COSINE = 0.05  # what is farther away shares next to nothing with a language
ENOUGH = 10  # labelled texts that tell how far those of their size lie from the centroids


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter trigrams; everything between words is one blank.

    None if the text has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    points = np.where(letter, points, 32)
    points = np.concatenate([[32], points[letter | np.r_[True, letter[:-1]]], [32]]).astype(np.uint32)
    mixed = points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77) ^ points[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means; starts from the rows least like the centres chosen so far."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                                  for k in range(len(centres))]))
    return centres


def _size_class(counts: np.ndarray) -> np.ndarray:
    """Bit length of the number of different trigrams, less one, of each row."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def _least_cosines(rows: np.ndarray, sizes: np.ndarray, centroids: int, slack: float) -> np.ndarray:
    """The cosine, for each size class, below which a text isn't in the language of ``rows``.

    Each half of the rows is measured against centroids of the other half, as
    a text is closer to centroids it helped to make.  The limit is ``slack``
    times the cosine that all but one in a hundred reach.  Short texts lie
    farther away, so a class with few rows gets half the limit of the next
    larger one, and the largest classes that of the largest with enough rows.
    """
    cosines = np.zeros(len(rows))
    if len(rows) > 1:
        for half in (0, 1):
            cosines[half::2] = (rows[half::2] @ _clusters(rows[1 - half::2], centroids).T).max(axis=1)
    limits, above = np.full(SIZES, LEAST_COSINE), None
    for size in range(SIZES - 1, -1, -1):
        own = cosines[sizes == size]
        if len(own) >= ENOUGH:
            found = slack * np.quantile(own, 0.01)
            if above is None:
                limits[size:] = found
            above = found if above is None else min(found, above)
        elif above is not None:
            above /= 2
        if above is not None:
            limits[size] = above
    return np.maximum(limits, LEAST_COSINE)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), their languages, trigram weights and, by size class, the cosines below which texts are rejected."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Columns ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

        A model without languages rejects only texts that are null or have no letter.
        """
        counts = [trigram_counts(text) for text in texts]
        known = np.array([c is not None for c in counts], bool)
        best, score, far = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if known.any() and len(self.languages):
            found = np.array([c for c in counts if c is not None])
            rows = _unit(np.log1p(found) * self.weights)
            likeness = rows @ self.centroids.T
            best[known], score[known] = likeness.argmax(axis=1), likeness.max(axis=1)
            far[known] = score[known] < self.limits[best[known], _size_class(found)]
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame({"lang_pred": np.where(known, names[best], UNKNOWN), "score": np.clip(score, 0, 1).astype(float),
                             "rejected": ~known | far})


def fit_language_model(labelled: DataFrame, per_language: int = 500, centroids: int = 4,
                       slack: float = 2 / 3) -> LanguageModel:
    """Learn centroids from columns ``doc_id``, ``text`` and ``lang``.

    At most about ``per_language`` texts of each language are used, chosen by
    a hash of their id; the number of languages is that of the label set.
    Rows without label or letters teach nothing.  How far the texts of a
    language lie from centroids they had no part in sets the limit beyond
    which others are rejected; ``slack`` is the share of their cosine that suffices.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < int(1_000_000 * min(1.0, per_language / size)) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = [trigram_counts(text) for text in batch["text"].to_pylist()]
            rows = [(i, lang, c.astype(np.uint16).tobytes()) for i, lang, c in
                    zip(batch["doc_id"].to_pylist(), batch["lang"].to_pylist(), counts) if c is not None]
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "lang", "counts"), row)) for row in rows],
                                             pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("counts", pa.binary())]))

    sample = labelled.where(chosen).mapInArrow(run, "doc_id long, lang string, counts binary").toPandas()
    sample = sample.sort_values(["lang", "doc_id", "counts"], ignore_index=True)
    if sample.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros((0, SIZES)))
    counts = np.array([np.frombuffer(c, np.uint16) for c in sample["counts"]]).astype(np.float32)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    rows = _unit(np.log1p(counts) * weights)
    sizes = _size_class(counts)
    languages, centres, limits = [], [], []
    for lang, own in sample.groupby("lang").indices.items():
        found = _clusters(rows[own], centroids)
        languages += [lang] * len(found)
        centres.append(found)
        limits += [_least_cosines(rows[own], sizes[own], centroids, slack)] * len(found)
    return LanguageModel(languages, np.vstack(centres).astype(np.float32), weights, np.array(limits))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected``, one row per row of ``docs``.

    Null texts and texts without a letter get language ``und``, score 0 and are rejected.
    A model without languages gives ``und`` and score 0 to all, but rejects no others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            found = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *map(pa.array, (found["lang_pred"], found["score"], found["rejected"]))],
                                             ["doc_id", *found.columns])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text the model doesn't reject.

    A model that learned no language, as from a table without labels, keeps every text with a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            yield batch.filter(pa.array(~shared.value.predict(batch["text"].to_pylist())["rejected"]))

    return docs.mapInArrow(run, docs.schema)
