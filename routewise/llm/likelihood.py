"""Probability of documents under a subword lattice learned from a collection.

A word's probability sums over all its segmentations into the pieces of an
existing vocabulary, computed by a forward recursion in log space.  The
pieces' weights start from the vocabulary's own scores and are fitted to the
distinct words of the training texts.  Words the training texts hold also
stand in the lattice as wholes, weighted by their counts.  Those counts are
kept per language, and a document's probability is the sum over the languages
it may be written in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import settled, slices, text_bytes
from routewise.llm.subword import START, BestPieceTrie, PieceTrie

END = b""        # ends every document; as a piece, every word
SEED = 42
OWN = 0.9        # weight of a language's counts against those of all texts
FLOOR = -700.0   # natural log of the smallest probability a double holds comfortably


def tokens_of(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame, languages: list[str | None]) -> DataFrame:
    """``word`` (bytes), ``n`` and ``by_language``: how often each token occurs in ``docs``.

    Texts in none of ``languages`` count with the first.
    """
    number = {language: i for i, language in enumerate(languages)}

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words, classes = zip(*counts)
        counted = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(classes, pa.int32()),
                                              pa.array(counts.values(), pa.int64())], ["word", "language", "n"])
        counts.clear()
        return counted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[bytes, int]] = Counter()
        for batch in slices(batches, "text"):
            for text, language in zip(text_bytes(batch["text"]), batch["lang"].to_pylist()):
                at = number.get(language, 0)
                for word, times in Counter(tokens_of(text)).items():
                    counts[word, at] += times
            if len(counts) > 300_000:
                yield batch_of(counts)
        if counts:
            yield batch_of(counts)

    by_language = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]
    return docs.select("text", "lang").mapInArrow(run, "word binary, language int, n long").groupBy("word").agg(F.sum("n").alias("n"), *by_language)


def fit_pieces(words: DataFrame, vocabulary: dict[str, float], rounds: int = 2) -> dict[str, float]:
    """Refit the pieces' log probabilities to how the distinct ``words`` are best segmented.

    What comes back to the driver is a count per piece, so the vocabulary bounds it.
    """
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(vocabulary)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie, counts = BestPieceTrie(shared.value), Counter()
            for batch in batches:
                for word in sorted(text_bytes(batch["word"])):
                    if word:
                        counts.update(trie.best_pieces(START + word.decode("utf-8", "replace")))
                        counts[""] += 1
            if counts:
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

        used = dict(words.select("word").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n")).collect())
        total = sum(used.get(piece, 0) + 0.1 for piece in vocabulary) + used.get("", 0) + 0.1
        vocabulary = {piece: log((used.get(piece, 0) + 0.1) / total) for piece in [*vocabulary, ""]}
    return vocabulary


@dataclass(frozen=True)
class WordModel:
    """``counts`` (``key``, ``n``, ``n0``, ...) of all training tokens; the most frequent also as arrays, sorted by key."""

    counts: DataFrame
    tokens: int
    distinct: int
    new: float                # share of tokens that earlier texts don't hold
    language_tokens: list[int]
    pieces: dict[str, float]
    keys: np.ndarray
    frequencies: np.ndarray   # a row for each key: n, n0, ...


def fit_words(docs: DataFrame, vocabulary: dict[str, float], frequent: int = 500_000, languages: int = 16) -> WordModel:
    """Learn from the columns ``text`` and ``lang`` of all of ``docs``.

    At most ``frequent`` words travel to every task.  The ``languages`` most
    frequent labels are told apart; texts with another label or none count
    with the first of them.
    """
    labels = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    names = [f"n{i}" for i in range(max(1, len(labels)))]
    counts = settled(count_words(docs, [row["lang"] for row in labels] or [None]).withColumn("key", F.xxhash64("word")))
    distinct, once, tokens, *of_language = counts.agg(
        F.count("*"), F.count_if(F.col("n") == 1), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", *names)]).first()
    # The lowest count that at most `frequent` words reach.
    levels = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    least, held = 100_001, 0
    for level in levels:
        held += level["words"]
        if held > frequent:
            break
        least = level["n"]
    table = counts.where(F.col("n") >= least).select("key", "n", *names).toPandas().sort_values("key")
    return WordModel(counts.select("key", "n", *names), tokens, distinct, (once + 1) / (tokens + 2), of_language, fit_pieces(counts, vocabulary),
                     table["key"].to_numpy(np.int64), table[["n", *names]].to_numpy(np.int64))


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """Log10 probabilities of every text of ``docs``.

    Columns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with add-one smoothing) and
    ``score`` (this model).  Null and empty texts consist of the end alone.
    Words are told apart by 64-bit hashes.  Frequent words are scored at once;
    the others are joined with the full table of counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.pieces, model.keys, model.frequencies))
    tokens, distinct, new = model.tokens, model.distinct, model.new
    sizes = [max(n, 1) for n in model.language_tokens]
    weights = [(1 - new) * OWN / n for n in sizes]
    general = (1 - new) * (1 - OWN) / max(tokens, 1)
    names = [f"n{i}" for i in range(len(sizes))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, keys, frequencies = shared.value
        trie, end = PieceTrie(pieces), pieces.get("", 0.0)
        for batch in slices(batches, "text", 24 << 20):
            number: dict[bytes, int] = {}
            texts = []
            for text in text_bytes(batch["text"]):
                own = Counter(tokens_of(text))
                texts.append((np.array([number.setdefault(word, len(number)) for word in own]), np.fromiter(own.values(), np.int64, len(own))))
            hashes = np.array([xxhash.xxh64_intdigest(word, SEED) for word in number], np.uint64).view(np.int64)
            lattice = np.full(len(number), FLOOR)
            for word in sorted(number):
                if word:
                    lattice[number[word]] = trie.path(START + word.decode("utf-8", "replace"))[-1].forward + end + log(new)
            counts = np.zeros((len(number), 1 + len(sizes)), np.int64)
            if len(keys):
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                counts = frequencies[place] * (keys[place] == hashes)[:, None]
            seen = counts[:, 0] > 0
            base = np.log(counts[:, 0] + 1.0)
            scores = np.log(counts[:, 1:] * np.array(weights) + (counts[:, :1] * general + np.exp(lattice)[:, None]) + 1e-300) * seen[:, None]
            rows = []
            for doc_id, (words, times) in zip(batch["doc_id"].to_pylist(), texts):
                known = seen[words]
                rare, often = words[~known], times[~known]
                rows.append({"doc_id": doc_id, "n_tokens": int(times.sum()), "known": int(times[known].sum()), "base": float(times @ base[words]),
                             "scores": times @ scores[words], "keys": hashes[rare], "times": often, "new": lattice[rare]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("scores", pa.list_(pa.float64())),
                        ("keys", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("new", pa.list_(pa.float64()))])
    scored = settled(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, known long, base double, scores array<double>, keys array<long>, times array<long>, new array<double>")
        .withColumn("row", F.monotonically_increasing_id()))
    counted = {c: F.coalesce(c, F.lit(0)) for c in ("n", *names)}

    def times_log(weight: float, name: str):
        """A whole word's log probability in one language; that of its pieces alone if it is new."""
        known = F.ln(counted[name] * weight + counted["n"] * general + F.exp("new"))
        return F.sum(F.col("times") * F.when(counted["n"] > 0, known).otherwise(F.col("new")))

    rare = (scored.select("row", F.explode(F.arrays_zip("keys", "times", "new")).alias("word")).select("row", F.col("word.keys").alias("key"), "word.times", "word.new")
            .join(model.counts, "key", "left").groupBy("row")
            .agg(F.sum(F.when(counted["n"] > 0, F.col("times")).otherwise(0)).alias("more_known"), F.sum(F.col("times") * F.ln(counted["n"] + 1)).alias("more_base"),
                 F.array(*[times_log(weight, name) for weight, name in zip(weights, names)]).alias("more_scores")))
    joint = [F.get("scores", F.lit(i)) + F.coalesce(F.get("more_scores", F.lit(i)), F.lit(0.0)) + log(size / sum(sizes)) for i, size in enumerate(sizes)]
    highest = F.array_max(F.array(*joint))
    ten = log(10)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * log(tokens + distinct + 1)) / ten).alias("base_score"),
        ((highest + F.ln(sum(F.exp(one - highest) for one in joint))) / ten).alias("score"))
