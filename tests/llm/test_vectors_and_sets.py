"""Vector codes, hard negatives and similar word sets against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewise.llm import codebooks, negatives, setjoin

VECTORS = "vec_id long, embedding array<float>, label int, code string, row long"


def vectors(count=300, length=32, seed=3):
    made = np.random.default_rng(seed).normal(size=(count, length)).astype(np.float32) / 4
    made[50:90] = made[49]  # copies of one vector
    rows = [(i, vector.tolist(), i % 7 or None, "x", 0) for i, vector in enumerate(made)]
    rows += [(None, made[3].tolist(), 2, "x", 0), (5, made[4].tolist(), 2, "x", 0), (5, made[4].tolist(), 2, "x", 0)]
    return rows, [(900, None, 1, "x", 0), (901, [1.0, None], 1, "x", 0), (902, [float("nan")] * length, 1, "x", 0), (903, [float("inf")] * length, 1, "x", 0)]


@pytest.fixture(scope="module")
def embeddings(spark):
    usable, unusable = vectors()
    return spark.createDataFrame(usable + unusable, VECTORS)


def test_codes_equal_plain_lloyd(embeddings):
    usable = sorted(vectors()[0], key=lambda row: (row[0] is None, row[0], row[1]))
    whole = np.floor(256 * np.array([row[1] for row in usable], float)).astype(np.int64).reshape(len(usable), 4, 8)
    books = whole[:16].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        chosen = distance.argmin(axis=2)
        for position in range(0 if last else 4):
            for entry in range(16):
                members = whole[chosen[:, position] == entry, position]
                if len(members):
                    books[position, entry] = members.sum(axis=0) // len(members)
    error = distance.min(axis=2).sum(axis=1)
    by_label = {}
    for row, off in zip(usable, error):
        by_label[row[2]] = by_label.get(row[2], 0) + int(off)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    expected = [(row[0], bytes(code.astype(np.uint8)).hex(), int(off), by_label[row[2]], digest) for row, code, off in zip(usable, chosen, error)]
    found = codebooks.compress_vectors(embeddings, positions=4, entries=16)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_more_rounds_never_lose_and_copies_keep_one_code(embeddings):
    losses = [codebooks.compress_vectors(embeddings, positions=4, entries=16, rounds=rounds).agg(F.sum("error")).first()[0] for rounds in (0, 1, 4)]
    assert losses[0] > losses[1] > losses[2]
    assert codebooks.compress_vectors(embeddings).where("vec_id between 49 and 89").select("code").distinct().count() == 1


def test_vectors_of_other_lengths_and_empty_tables(spark, embeddings):
    uneven = spark.createDataFrame([(1, [0.5, 0.25, 1.0], 1, "x", 0), (2, [0.5], 1, "x", 0), (3, [], 1, "x", 0)], VECTORS)
    assert codebooks.compress_vectors(uneven, positions=2).orderBy("vec_id").select("vec_id", "error").collect() == [(1, 0), (2, 0), (3, 0)]
    for table in (embeddings.limit(0), embeddings.where("vec_id > 899")):
        assert codebooks.compress_vectors(table).collect() == []
        assert negatives.mine_hard_negatives(table, F.lit(True)).collect() == []


def brute_negatives(rows, is_anchor):
    rows = [row for row in rows if row[0] is not None and row[2] is not None]
    ids, labels = np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    whole = np.floor(256 * np.array([row[1] for row in rows], float)).astype(np.int64)
    for at in np.flatnonzero(is_anchor(ids)):
        scores = whole @ whole[at]
        order = np.lexsort((ids, -scores))
        order = order[order != at]
        for positive in order[labels[order] == labels[at]][:5]:
            others = order[labels[order] != labels[at]]
            near = others[(30 * scores[positive] <= 100 * scores[others]) & (100 * scores[others] <= 90 * scores[positive])][:10]
            yield from ((ids[at], ids[positive], rank + 1, ids[other], scores[positive], scores[other]) for rank, other in enumerate(near))


@pytest.mark.parametrize("shard_rows", [16384, 40])
def test_hard_negatives_equal_full_scoring(embeddings, shard_rows):
    found = negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect())) == sorted(brute_negatives(vectors()[0], lambda ids: ids % 10 == 0))


def test_threshold_search_reads_no_more_than_it_must():
    one_steep = np.zeros((5000, 4))
    one_steep[:, 0] = np.arange(5000)
    lists = negatives.SortedLists(np.arange(5000), one_steep)
    lists.vectors = one_steep.copy()
    lists.vectors[:1000] = np.nan  # rows that a search from the top must not reach
    (places, scores), = lists.best(np.array([1.0, 0, 0, 0]), np.ones(5000, bool), [-10 ** 9], [10 ** 9], 3)
    assert places.tolist() == [4999, 4998, 4997] and scores.tolist() == [4999, 4998, 4997]


def texts(seed=11):
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeiourstln", k=pick.randint(2, 6))) for _ in range(300)]
    made = []
    for _ in range(25):
        base = pick.choices(words, k=pick.randint(20, 200))
        for _ in range(pick.randint(1, 8)):  # copies with some words replaced
            made.append(" ".join(pick.choice(words) if pick.random() < pick.choice([0, .02, .05, .08]) else word for word in base))
    return made + ["", None, " \n ", "one", "ONE", "one one", "É é", "é é", "la " * 70000, "La\tla " * 3]


def brute_groups(made):
    sets = []
    for text in made:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    label = list(range(len(made)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if one and 100 * common >= 80 * (len(one) + len(sets[j]) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if own == high else own for own in label]
    return [(i, len(one), own, i == own) for i, (one, own) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("crowded", [1024, 8])
def test_similar_sets_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(setjoin, "CROWDED", crowded)
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts())], "doc_id long, text string, node long, digest string")
    found = setjoin.similar_set_groups(table).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == brute_groups(texts())


def test_repeated_and_missing_ids(spark):
    one, two = "a b c d e f g h", "k l m n o p q r"
    table = spark.createDataFrame([(4, one), (4, two), (3, two), (3, two), (None, one), (None, "x y z"), (None, "x y z")], "doc_id long, text string")
    found = sorted(map(tuple, setjoin.similar_set_groups(table).collect()), key=str)
    assert found == sorted([(4, 7, 4, True), (4, 7, 3, False), (3, 7, 3, True), (3, 7, 3, True), (None, 7, 4, False), (None, 2, None, True), (None, 2, None, True)], key=str)
    assert setjoin.similar_set_groups(table.limit(0)).collect() == []


def test_no_partner_is_lost_in_a_crowded_node(spark, monkeypatch):
    # Made-up pairs of near copies; all texts share their first words, so that they crowd the same nodes.
    monkeypatch.setattr(setjoin, "CROWDED", 4)
    shared = " ".join(f"common{i}" for i in range(90))
    texts = [(2 * pair + copy, " ".join([shared, *[f"own{pair}x{i}" for i in range(14)], *["more"] * copy])) for pair in range(150) for copy in range(2)]
    got = setjoin.similar_set_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in got} == {doc_id: doc_id // 2 * 2 for doc_id, _ in texts}


def test_sets_outside_the_largest_group_meet_their_whole_crowd(spark, monkeypatch):
    monkeypatch.setattr(setjoin, "CROWDED", 4)
    sets = spark.range(20).selectExpr("id AS set_id", "10L AS n_shingles", "X'00' AS sketch", "array(array(1, 2, 3)) AS paths")
    roots = spark.createDataFrame([(i, 0) for i in range(12)], "node long, root long")
    rows = setjoin._left_over(setjoin._nodes(sets), roots).select("node", "set_id").collect()
    assert len(rows) == len(set(rows))
    members = {}
    for row in rows:
        members.setdefault(row.node, set()).add(row.set_id)
    met = {(a, b) for own in members.values() for a in own for b in own}
    assert met >= {(a, b) for a in range(12, 20) for b in range(20)}
    assert max(map(len, members.values())) < 20
