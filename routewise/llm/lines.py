"""Remove lines that repeat, or nearly repeat, an earlier line of the collection.

An exact set-similarity join over the distinct token sets of all lines, in
DataFrame operations only.  A line's tokens are ordered by rarity.  Two sets
whose Jaccard similarity reaches the threshold share a token among the first
few of each (prefix filter), have similar sizes (length filter), have enough
tokens left after the shared one (positional filter), and differ in few bits
when each token flips one of 128; what passes is verified on the whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.sizing import broadcast_if_small
from routewise.llm.shared import stored

BUCKETS = 1 << 16
WORDS = 2  # 64-bit words of a line's bit map
LOW_BITS = (1 << 48) - 1  # of a token: its hash without the rank
POINTS = (0, 0x5A5A5A5A5A5A)  # anchors are the tokens closest to and farthest from these


def _words(text: Column) -> Column:
    """The lower-cased words of a text; splitting at one plain character needs no pattern matching."""
    for space in "\t\r\f\v\n":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(F.lower(text), " "), "")


def _flipped(word: int) -> Column:
    """One word of the bit map in which each token flips a bit."""
    return F.expr(f"aggregate(filter(tokens, token -> (token >> 6 & {WORDS - 1}) = {word}), 0L,"
                  " (bits, token) -> bits ^ shiftleft(1L, cast(token & 63 as int)))")


def rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank of each of 65,536 token buckets, from the rarest to the most frequent.

    A bucket is the top 16 bits of a token's hash; all tokens of all texts are counted.
    """
    tokens = docs.select(F.explode(_words(F.col("text"))).alias("token"))
    counts = dict(tokens.groupBy(F.shiftrightunsigned(F.xxhash64("token"), 48).alias("bucket")).count().collect())
    order = sorted(range(BUCKETS), key=lambda bucket: (counts.get(bucket, 0), bucket))
    ranks = [0] * BUCKETS
    for rank, bucket in enumerate(order):
        ranks[bucket] = rank
    return ranks


def split_lines(docs: DataFrame) -> DataFrame:
    """``at`` (document and line number) and ``line`` of every line that has words."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^ \t\r\f\x0B]")).select(F.struct("doc_id", "line_no").alias("at"), "line"))


def tokenized(lines: DataFrame, ranks: list[int]) -> DataFrame:
    """``at`` and ``tokens`` of every line.

    A token is a number: its bucket's rank above the rest of its hash, so that
    plain ascending order puts rare tokens first.
    """
    # What turns the bucket at the top of a hash into its rank when both are combined by exclusive or.
    # Numbers are signed, so the top bit is flipped: the lower half of the ranks is negative.
    table = F.split(F.lit(",".join(str(bucket ^ rank ^ BUCKETS // 2) for bucket, rank in enumerate(ranks))), ",").cast("array<long>")
    hashes = F.transform(_words(F.col("line")), lambda word: F.xxhash64(word))
    ranked = F.transform(hashes, lambda value: value.bitwiseXOR(F.shiftleft(F.get(table, F.shiftrightunsigned(value, 48).cast("int")), 48)))
    return lines.select("at", F.sort_array(F.array_distinct(ranked)).alias("tokens"))


def _features(tokens: Column, threshold: float) -> list[Column]:
    """What the filters know of a line's ``tokens``.

    ``prefix`` holds the tokens of which two similar lines share at least one,
    ``anchors`` the ones closest to a few fixed points among the rarer half:
    near copies nearly always agree on one of them.
    """
    size = F.size(tokens)
    rarer = F.transform(F.slice(tokens, 1, F.ceil(size / 2).cast("int")), lambda token: token.bitwiseAND(F.lit(LOW_BITS)))
    anchors = [pick(F.transform(rarer, lambda value: value.bitwiseXOR(F.lit(point))))
               for point in POINTS for pick in (F.array_min, F.array_max)]
    return [size.alias("size"), F.struct(*[_flipped(i).alias(f"w{i}") for i in range(WORDS)]).alias("bits"),
            F.transform(F.slice(tokens, 1, (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")), lambda token: F.hash(token)).alias("prefix"),
            F.array(*[F.hash(F.lit(i), anchor) for i, anchor in enumerate(anchors)]).alias("anchors")]


def _similar_size_and_bits(total: Column, needed: Column) -> Column:
    """Whether lines ``a`` and ``b`` can share ``needed`` of their ``total`` tokens."""
    # Tokens of both sets cancel out, so each bit that differs stands for at least one that only one set has.
    unshared = sum(F.bit_count(F.col(f"bits_a.w{i}").bitwiseXOR(F.col(f"bits_b.w{i}"))) for i in range(WORDS))
    return (F.least("size_a", "size_b") >= needed) & (unshared <= total - 2 * needed)


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` twice, their columns ending in ``_a`` and ``_b``."""
    return tuple(rows.select(*[F.col(c).alias(f"{c}_{side}") for c in rows.columns]) for side in "ab")


def _needed(threshold: float) -> tuple[Column, Column]:
    """Tokens of ``a`` and ``b`` together, and how many both must hold to reach the threshold."""
    total = F.col("size_a") + F.col("size_b")
    return total, F.ceil(total * (threshold / (1 + threshold)) - 1e-9)


def _near_copies(firsts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of a set and the earliest one with the same anchor."""
    rows = firsts.select(F.explode("anchors").alias("anchor"), "at", "size", "bits")
    earliest = rows.groupBy("anchor").agg(F.min(F.struct("at", "size", "bits")).alias("set")).select("anchor", "set.*")
    a, b = _sides(earliest)[0], _sides(rows)[1]
    return (b.join(a, (F.col("anchor_a") == F.col("anchor_b")) & _similar_size_and_bits(*_needed(threshold)) & (F.col("at_a") < F.col("at_b")))
            .select(F.col("at_a").alias("a"), F.col("at_b").alias("b")).distinct())


def _prefix_pairs(firsts: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` that share a prefix token and pass every filter; ``a`` occurs first, ``b`` is not in ``found``.

    Both sides of the join are the same rows, so Spark shuffles them once.
    ``left`` counts a set's tokens from the shared one on, as a negative number
    for sets in ``found``; both sides must read the same columns.
    """
    marked = firsts.join(broadcast_if_small(found.withColumn("matched", F.lit(True))), "at", "left")
    left = F.col("size") - F.col("place")
    tokens = (marked.select("at", "size", "bits", "matched", F.posexplode("prefix").alias("place", "token"))
              .select("token", "at", "size", "bits", F.when(F.col("matched"), -left).otherwise(left).alias("left")))
    a, b = _sides(tokens)
    total, needed = _needed(threshold)
    return (b.join(a, (F.col("token_a") == F.col("token_b")) & (F.least(F.abs("left_a"), "left_b") >= needed)
                   & _similar_size_and_bits(total, needed) & (F.col("at_a") < F.col("at_b")))
            .select(F.col("at_a").alias("a"), F.col("at_b").alias("b")).distinct())


def _verified(pairs: DataFrame, docs: DataFrame, ranks: list[int], threshold: float) -> DataFrame:
    """``at`` of the later sets of ``pairs`` whose Jaccard similarity to their partner reaches the threshold."""
    pairs = stored(pairs)
    wanted = stored(pairs.select(F.col("a").alias("at")).union(pairs.select("b")).distinct())
    whole = stored(tokenized(split_lines(docs).join(broadcast_if_small(wanted), "at", "left_semi"), ranks).dropDuplicates(["at"]))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(whole.select(F.col("at").alias("a"), F.col("tokens").alias("tokens_a")), "a")
            .join(whole.select(F.col("at").alias("b"), F.col("tokens").alias("tokens_b")), "b")
            .where(shared >= threshold * (F.size("tokens_a") + F.size("tokens_b") - shared) - 1e-9)
            .select(F.col("b").alias("at")).distinct())


def later_sets(firsts: DataFrame, docs: DataFrame, ranks: list[int], threshold: float) -> DataFrame:
    """``at`` of every distinct token set that is similar to one that occurs earlier.

    ``firsts`` has a row for each distinct set: ``at`` (where it first occurs)
    and its features.  One earlier partner is enough, so a set is first
    compared with the earliest holder of each of its anchors.  That settles
    groups of near copies without forming their pairs; only sets without a
    match so far look for a partner among all others.
    """
    # Sets too small to differ and still reach the threshold have no partner.
    firsts = firsts.where(F.col("size") >= F.lit(threshold / (1 - threshold) - 1e-9))
    found = stored(_verified(_near_copies(firsts, threshold), docs, ranks, threshold))
    return found.union(_verified(_prefix_pairs(firsts, found, threshold), docs, ranks, threshold))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``removed``: the sorted numbers of its lines that match an earlier line.

    Earlier means a smaller ``doc_id`` or, in the same document, a smaller
    line number; lines match if the Jaccard similarity of their sets of
    lower-cased words is at least ``threshold``.  Lines are judged on the
    input, so an earlier line counts also if it goes itself.  Blank lines
    never match.  Rows that repeat a ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", "text")
    ranks = rarity_ranks(docs)
    lines = stored(tokenized(split_lines(docs), ranks).select(
        "at", F.struct(F.xxhash64("tokens").alias("x"), F.xxhash64(F.lit(1), "tokens").alias("y")).alias("set"),
        *_features(F.col("tokens"), threshold)))
    firsts = stored(lines.groupBy("set").agg(F.min(F.struct("at", "size", "bits", "prefix", "anchors")).alias("first"), F.count("*").alias("copies"))
                    .select("set", "copies", "first.*"))
    similar = later_sets(firsts, docs, ranks, threshold).withColumn("similar", F.lit(True))
    sets = (firsts.select("set", "copies", "at").join(similar, "at", "left").where("similar or copies > 1")
            .select("set", F.col("at").alias("first"), "similar"))
    return (lines.select("at", "set").join(sets, "set").where("similar or at > first").groupBy("at.doc_id")
            .agg(F.array_sort(F.collect_set("at.line_no")).alias("removed")))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines`` (how many went).

    All rows and columns stay; a text of which every line goes becomes empty,
    a null text stays null.  A column ``removed_lines`` of ``docs`` is replaced.
    """
    found = stored(repeated_lines(docs, threshold))
    removed = found["removed"]
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, number: ~F.array_contains(removed, number)), "\n")
    return (docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left")
            .select(*[F.when(removed.isNull(), docs["text"]).otherwise(kept).alias("text") if c == "text" else docs[c]
                      for c in docs.columns if c != "removed_lines"], F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines")))
