"""Tokenise documents and pack them into fixed-length training sequences.

Vector best-fit: every sequence has three capacities - tokens, documents and
attention cost (the sum of squared piece lengths) - and a piece goes into the
open sequence that it leaves with the smallest weighted norm of what remains,
among those where it fits all three.  Longest pieces go first.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import settled, slices

VOCABULARY = "word_bpe_49k.json"

#: Texts of these characters only are cut into words by WORD as the tokenizer cuts them.
PLAIN = re.compile(r"[\t\n\r\x20-\x7e\u00a1-\u024f\u2010-\u2027]*")


def _plain(category: str) -> str:
    """The lower-cased plain characters of a Unicode category, for use in a pattern."""
    found = {low for code in range(0x2028) if PLAIN.fullmatch(chr(code)) for low in chr(code).lower()}
    return re.escape("".join(sorted(c for c in found if unicodedata.category(c).startswith(category))))


#: How the tokenizer cuts lower-cased text before it looks up word pieces.
WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[{0}]+|[{1}]|[^\\s{0}{1}]+".format(_plain("L"), _plain("N")))


class WordEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Word pieces don't depend on their neighbours, so each distinct word is
    encoded once and remembered, up to ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._ids(word)
        return ids

    def learn(self, words: list[str]) -> None:
        """Encode new words side by side, in one text."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        starts = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1)) * 4
        if len(starts) == len(words):
            self.update(zip(words, (ids[i:j] for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [None if not PLAIN.fullmatch(text) or any(token in text for token in self.special)
               else WORD.findall(unicodedata.normalize("NFC", text).lower()) for text in texts]
        if len(self) >= self.limit:  # not later: the words of these texts must stay
            self.clear()
        known = [None if words is None else [*map(self.get, words)] for words in cut]
        new = list({word for words, ids in zip(cut, known) if words for word, own in zip(words, ids) if own is None})
        for at in range(0, len(new), 10_000):
            self.learn(new[at:at + 10_000])
        return [self._ids(text) if words is None else b"".join([self[word] if own is None else own for word, own in zip(words, ids)])
                for text, words, ids in zip(texts, cut, known)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it for its next tasks."""
    return WordEncoder(path)


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each measure counts when sequences are compared.

    The default document and attention limits are those that the token limit
    implies, so they never cost a sequence; lower them to bound how many
    documents share a sequence or what its attention costs.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.02, 0.02)


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Each document's ids, with id 0 at its end, cut into pieces of at most ``length``.

    Columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    Null and empty texts give one piece that holds only the end.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = word_encoder(path), 4 * length
        for batch in slices(batches, "text", 1 << 20):  # the words of a slice take many times its size
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode([text or "" for text in batch["text"].to_pylist()])):
                ids += bytes(4)
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may exceed ``capacity.tokens``."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, numbers = np.zeros((3, 1024)), np.zeros(1024, np.int64)
    shortest = lengths.min(initial=capacity.tokens)
    opened = held = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        need = np.array([size, 1, size * size], float)
        left = free[:, :held] - need[:, None]
        fits = (left >= 0).all(axis=0)
        if fits.any():
            norm = weights @ np.square(left / limits[:, None])
            at = int(np.where(fits, norm, np.inf).argmin())
        else:
            if held == free.shape[1]:
                free, numbers = np.hstack([free, np.zeros_like(free)]), np.r_[numbers, np.zeros_like(numbers)]
            at, held = held, held + 1
            free[:, at], numbers[at] = limits, opened
            opened += 1
        sequence[item], offset[item] = numbers[at], capacity.tokens - free[0, at]
        free[:, at] -= need
        if free[0, at] < shortest or free[1, at] < 1:  # full: nothing that is left can go in
            held -= 1
            free[:, at], numbers[at] = free[:, held], numbers[held]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: Capacity = Capacity(), group: int = 16_384) -> DataFrame:
    """The pieces of ``docs`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Pieces are dealt by hash into groups of about ``group`` that are packed
    side by side; a group leaves at most a few sequences part-filled, so the
    total stays within a small fraction of a percent of packing all at once.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    if capacity.documents < 1 or capacity.attention < capacity.tokens ** 2:
        raise ValueError("a sequence must be able to hold one whole piece")
    pieces = settled(token_pieces(docs, tokenizer_dir, capacity.tokens))
    groups = max(1, round(pieces.count() / group))
    names = [*pieces.columns, "sequence_id", "offset"]

    def run(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, own["offset"] = best_fit(own["length"].to_numpy(), capacity)
        own["sequence_id"] = (int(key[0]) << 32) + sequence
        return own[names]

    return (pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("dealt"))
            .applyInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
