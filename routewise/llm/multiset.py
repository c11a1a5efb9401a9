"""Fingerprints of documents that add up from their paragraphs.

Each paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, each number modulo a power of two.  Sums don't
depend on order, and a paragraph is added or taken away without reading the
rest.  A paragraph's vector has two parts: numbers drawn from a hash of the
whole paragraph, which make different paragraph multisets unequal, and signed
counts of its hashed word pairs, which keep similar texts close.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import dealt_in_order

EXACT = 8        # 32-bit numbers from the paragraph's hash
SIMILAR = 256    # 16-bit numbers from its word pairs


class Fingerprint:
    """A multiset of paragraphs as sums modulo 2**32 and 2**16."""

    def __init__(self):
        self.exact = np.zeros(EXACT, np.uint32)
        self.similar = np.zeros(SIMILAR, np.uint16)

    def add(self, text: str, times: int = 1) -> "Fingerprint":
        """Add every non-empty line of ``text``; ``times=-1`` takes it away again."""
        features, digest = [], xxhash.xxh64_intdigest
        for line in text.encode("utf-8", "replace").split(b"\n"):
            if line:
                self.exact += np.frombuffer(hashlib.blake2b(line, digest_size=4 * EXACT).digest(), np.uint32) * np.uint32(times % 2 ** 32)
                words = line.split()
                features += [digest(a + b" " + b) for a, b in zip(words, words[1:])] or [digest(line)]
        hashes = np.array(features, np.uint64)
        place = (hashes & np.uint64(SIMILAR - 1)).astype(np.int64)
        sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
        self.similar += (np.bincount(place, sign, SIMILAR).astype(np.int64) * times).astype(np.uint16)
        return self

    def edited(self, removed: str, added: str) -> "Fingerprint":
        """The fingerprint after lines are replaced, without reading the others."""
        copy = Fingerprint()
        copy.exact, copy.similar = self.exact.copy(), self.similar.copy()
        return copy.add(removed, -1).add(added)

    def __str__(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.similar.tobytes()).decode()

    def likeness(self, other: "Fingerprint") -> float:
        """1 for equal fingerprints, about the share of common word pairs otherwise, 0 for nothing in common."""
        if (self.exact == other.exact).all() and (self.similar == other.similar).all():
            return 1.0
        a, b = (x.similar.view(np.int16).astype(float) for x in (self, other))
        total = float(a @ a + b @ b)
        return min(1.0, max(0.0, 2 * float(a @ b) / total)) if total else 0.0


def splice(text: str, following: str) -> tuple[str, str, str]:
    """Replace the last quarter of ``text`` by as much of ``following``.

    Returns the new text, the lines that went and the lines that came.
    """
    keep = len(text) - len(text) // 4
    line = text.rfind("\n", 0, keep) + 1
    tail = following[:len(text) - keep]
    return text[:keep] + tail, text[line:], text[line:keep] + tail


def compare_with_next(docs: DataFrame, range_rows: int = 8192) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next document.

    The next document has the next larger ``doc_id``; after the last comes the
    first.  Rows with equal ids are ordered by text, null ids come first, null
    texts are empty.  Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-2 ** 63)).cast("long").alias("place"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before = None, None
        for batch in batches:
            rows = []
            for doc_id, text, part, ahead in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part", "ahead"))):
                if part != current:
                    current, before = part, None
                elif before is None:
                    continue  # a further row of the look-ahead's id
                own = Fingerprint().add(text)
                if before is not None:
                    last_id, last, print_ = before
                    changed, removed, added = splice(last, text)
                    edited = print_.edited(removed, added)
                    rows.append((last_id, len(last), hashlib.sha256(changed.encode()).hexdigest(), str(print_), str(edited),
                                 print_.likeness(edited), print_.likeness(own)))
                before = None if ahead else (doc_id, text, own)
            if rows:
                kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return (dealt_in_order(docs, "place", range_rows, "text").select("doc_id", "text", "part", "ahead")
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                             " edited_fingerprint string, near_edited double, near_next double"))
