"""Segment words into the pieces of an existing vocabulary, sharing work between words.

Words are inserted in a trie.  A node holds what the unigram model says of the
prefix that leads to it: the log probability summed over all segmentations, or
the best single segmentation.  Either follows from earlier nodes, so a prefix
that many words share is computed once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame

from routewise.llm.shared import slices, text_bytes

VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # stands before every word in the vocabulary's pieces
BYTE_PIECE = re.compile(r"<0x[0-9A-F]{2}>")


def load_vocabulary(tokenizer_dir: str) -> dict[str, float]:
    """Natural log probability of each piece of the vocabulary file.

    The file's scores are ranks: 0 for the first piece, -1 for the next.  A
    piece's probability falls with its rank by Zipf's law.  Byte pieces have
    no rank and come last.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, VOCABULARY))
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    ranks = {model.id_to_piece(i): len(usable) if model.is_byte(i) else -model.get_score(i) for i in usable}
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -log(rank + 1) - total for piece, rank in ranks.items()}


class _Node(dict):
    """The following nodes by character, and what is known of the prefix that ends here."""

    __slots__ = ("forward", "count", "back")

    def __init__(self, forward: float = 0.0, count: int = 0, back: int = 0):
        self.forward, self.count, self.back = forward, count, back


class PieceTrie:
    """Unigram segmentations of words; forgets its nodes when there are ``limit`` of them.

    A node's ``forward`` is the log probability of its prefix, summed over all
    segmentations.  ``count`` and ``back`` (pieces, and length of the last one)
    belong to :class:`BestPieceTrie`.
    """

    def __init__(self, vocabulary: dict[str, float], limit: int = 500_000):
        self.vocabulary, self.limit = vocabulary, limit
        # Whatever a piece may end in: its log probability, or 0 if it is no piece itself.  A search for the
        # pieces that end at a character grows to the left and stops at the first string that isn't in here.
        self.endings = {piece[at:]: 0.0 for piece in vocabulary for at in range(len(piece)) if not BYTE_PIECE.fullmatch(piece)}
        self.endings.update((piece, score) for piece, score in vocabulary.items() if piece in self.endings)
        self.clear()

    def clear(self) -> None:
        self.root, self.nodes = _Node(), 0

    def _bytes(self, character: str) -> tuple[float, int]:
        """Log probability and number of the byte pieces of a character the vocabulary lacks."""
        pieces = [f"<0x{byte:02X}>" for byte in character.encode("utf-8", "replace")]
        return sum(self.vocabulary[piece] for piece in pieces), len(pieces)

    def _reached(self, path: list[_Node], word: str, end: int) -> _Node:
        """A new node for the first ``end`` characters of ``word``; ``path`` holds those of all shorter prefixes."""
        get = self.endings.get
        forward = path[-1].forward + (get(word[end - 1]) or self._bytes(word[end - 1])[0])
        for start in range(end - 2, -1, -1):
            score = get(word[start:end])
            if score is None:
                break
            if score:
                way = path[start].forward + score
                forward = way + log1p(exp(forward - way)) if way > forward else forward + log1p(exp(way - forward))
        return _Node(forward)

    def path(self, word: str) -> list[_Node]:
        """The nodes from the root to the end of ``word``; the last one describes the word."""
        if self.nodes > self.limit:
            self.clear()
        node, path = self.root, [self.root]
        for end, character in enumerate(word, 1):
            following = node.get(character)
            if following is None:
                following = node[character] = self._reached(path, word, end)
                self.nodes += 1
            node = following
            path.append(node)
        return path


class BestPieceTrie(PieceTrie):
    """Like :class:`PieceTrie` for the most probable segmentation alone, whose log probability is ``forward``."""

    def _reached(self, path: list[_Node], word: str, end: int) -> _Node:
        get, before = self.endings.get, path[-1]
        score, pieces = get(word[end - 1]), 1
        if not score:
            score, pieces = self._bytes(word[end - 1])
        best, count, back = before.forward + score, before.count + pieces, 1
        for start in range(end - 2, -1, -1):
            score = get(word[start:end])
            if score is None:
                break
            if score and path[start].forward + score > best:
                best, count, back = path[start].forward + score, path[start].count + 1, end - start
        return _Node(best, count, back)

    def best_pieces(self, word: str) -> list[str]:
        """The most probable segmentation of ``word``."""
        path, end, pieces = self.path(word), len(word), []
        while end:
            start = end - path[end].back
            pieces.append(word[start:end])
            end = start
        return pieces[::-1]


class WordTokens(dict):
    """Number of pieces in the best segmentation of a word, remembered for up to ``limit`` words."""

    def __init__(self, vocabulary: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.trie, self.limit = BestPieceTrie(vocabulary), limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = self.trie.path(START + word.decode("utf-8", "replace"))[-1].count
        return count


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens``, one row per row of ``docs``.

    Words are separated by ASCII white space.  Null and empty texts have no
    tokens; characters outside the vocabulary count one token per UTF-8 byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(shared.value)
        for batch in slices(batches, "text"):
            words = [text.split() for text in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(tokens.__getitem__, own)) for own in words], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
