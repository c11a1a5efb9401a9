"""Text operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewise.llm import decontaminate, language, likelihood, lines, multiset, packing, pages, simhash, subword, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, fp long"


def texts(seed=7):
    """Random sentences with copies, near copies, shared passages and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeiourstln", k=pick.randint(2, 7))) for _ in range(400)]
    made = ["\n".join(" ".join(pick.choices(words, k=pick.randint(3, 30))) for _ in range(pick.randint(1, 5))) for _ in range(40)]
    made += [made[3], made[3], made[5] + " extra", made[7].upper(), made[8] + "\n" + made[9], "", None, "   ", "one", "ß" * 60 + made[2], "la " * 3000]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond the usual ones clash with names the operators use inside."""
    rows = [(i, text, "xx", "s", len(text or ""), None, None) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_near_duplicate_groups_equal_all_pairs(docs):
    found = simhash.near_duplicate_groups(docs).toPandas()
    prints = found["fp"].to_numpy().view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    label = found["doc_id"].to_numpy()
    for _ in label:
        label = np.where(near, label[None], len(label)).min(axis=1)
    assert label.tolist() == found["component_id"].tolist()
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_documents_without_id_stay(spark):
    one, two, three = texts()[:3]
    table = spark.createDataFrame([(None, one), (None, two), (None, two), (7, three), (None, three)], "doc_id long, text string")
    kept = [(row.doc_id, row.text) for row in simhash.keep_one_of_each_group(table).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (7, three)], key=str)


def test_dense_groups_leave_a_spanning_forest():
    near = np.array([1 << i for i in range(40)] + [0xFFFF << 40], np.uint64)
    a, b = simhash.spanning_links(near, 4)
    assert len(a) == 39 and not {0xFFFF << 40} & {*a.tolist(), *b.tolist()}


def test_repeated_strings_equal_brute_force(docs):
    data = [(text or "").encode() for text in texts()]
    first = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for row in suffixes.drop_repeated_strings(docs).collect():
        text, gone = data[row.doc_id], set()
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < row.doc_id:
                gone.update(range(at, at + 50))
        assert bytes(row.kept) == bytes(byte for at, byte in enumerate(text) if at not in gone)
        assert row.n_removed == len(gone) and row.n_spans == sum(at - 1 not in gone for at in gone)


def test_runs_merge_in_order_with_their_common_prefixes():
    pick = random.Random(1)
    runs = [sorted((bytes(pick.choices(b"ab", k=pick.randint(0, 9))), run, i) for i in range(pick.randint(1, 40))) for run in range(7)]
    before, merged = None, []
    for shared, text, owners, places in suffixes.merge_runs([suffixes.read_run(**suffixes.front_code(run)) for run in runs]):
        assert before is None or shared == suffixes.common_prefix(before, text)
        merged += [(text, int(owner), int(place)) for owner, place in zip(owners, places)]
        before = text
    assert [m[0] for m in merged] == sorted(m[0] for m in merged) and sorted(merged) == sorted(x for run in runs for x in run)


def test_similar_lines_equal_brute_force(docs):
    sets = [((i, j), set(line.lower().split())) for i, text in enumerate(texts()) for j, line in enumerate((text or "").split("\n"))]
    sets = [(at, words) for at, words in sets if words]
    expected = {}
    for n, (at, words) in enumerate(sets):
        if any(len(words & other) >= 0.8 * len(words | other) - 1e-12 for _, other in sets[:n]):
            expected.setdefault(at[0], []).append(at[1])
    found = {row.doc_id: row.removed for row in lines.repeated_lines(docs).collect()}
    assert found == expected
    assert lines.drop_repeated_lines(docs).count() == docs.count()


def test_rare_words_come_first(spark):
    table = spark.createDataFrame([(1, "often usual rare"), (2, "often usual"), (3, "often")], "doc_id long, text string")
    low = lines.LOW_BITS
    tokens = lines.tokenized(lines.split_lines(table).where("at.doc_id = 1"), lines.rarity_ranks(table)).first().tokens
    hashes = table.select(*[F.xxhash64(F.lit(word)) for word in ("rare", "usual", "often")]).first()
    assert [token & low for token in tokens] == [value & low for value in hashes]


def test_packing_keeps_every_token(docs, vocabularies):
    from tokenizers import Tokenizer

    packed = packing.pack_documents(docs, vocabularies).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(os.path.join(vocabularies, packing.VOCABULARY))
    expected = []
    for text in texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [zlib.crc32(ids[at:at + 2048].tobytes()) for at in range(0, len(ids), 2048)]
    assert packed["ids_crc32"].tolist() == expected
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 2048


def test_every_capacity_holds():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, packing.Capacity(tokens=100, documents=3, attention=10_000))
    assert np.bincount(sequence).max() <= 3 and np.bincount(sequence, lengths).max() <= 100
    assert np.bincount(sequence, lengths ** 2).max() <= 10_000


def test_benchmark_passages_are_found(spark, docs):
    item = " ".join(f"word{i}" for i in range(60))
    near = item.replace("word30", "other")
    more = spark.createDataFrame([(100, "before " + item + " after"), (101, near), (102, " ".join(f"word{i}" for i in range(20))), (103, "so Very short it is")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "very short"), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.benchmark_matches(docs.select("doc_id", "text").union(more), bench).collect()}
    assert found == {(100, 1): 1.0, (101, 1): pytest.approx(51 / 61), (103, 2): 1.0}


def test_a_leaked_document_takes_no_other_with_it(spark):
    item = " ".join(f"word{i}" for i in range(30))
    table = spark.createDataFrame([(None, "so " + item), (None, "clean"), (1, item), (1, "also clean"), (2, None)], "doc_id long, text string")
    kept = decontaminate.drop_contaminated(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(row.text or "" for row in kept.collect()) == ["", "also clean", "clean"]
    assert decontaminate.drop_contaminated(table.where("false"), spark.createDataFrame([], "item_id long, text string")).isEmpty()


def test_languages_are_told_apart(spark):
    pick = random.Random(3)
    syllables = {"north": ["ska", "ven", "oj", "tur"], "south": ["llo", "aci", "ero", "qui"]}
    rows = [(i, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30)), lang) for i in range(80) for lang in [pick.choice(["north", "south"])]]
    rows += [(90, None, "north"), (91, "12 34 !", "south")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(table.where("doc_id < 40"))
    for row in language.identify_languages(table, model).collect():
        assert row.lang_pred == (rows[row.doc_id][2] if row.doc_id < 90 else "und") and 0 <= row.score <= 1
    assert language.keep_known_languages(table, model).count() == 80


def test_a_language_left_out_of_training_is_rejected(spark):
    pick = random.Random(5)
    common = ["tion", "per"]  # what all three made-up languages share
    own = {"east": ["ska", "ven", "oj", "tur"], "west": ["llo", "aci", "ero", "qui"], "other": ["zza", "gli", "unk", "ebo"]}
    rows = [(i, " ".join("".join(pick.choices(own[lang] + common, k=3)) for _ in range(60)), lang) for i in range(240) for lang in [list(own)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(table.where("lang <> 'other' and doc_id < 120"))
    found = language.identify_languages(table, model).toPandas()
    foreign = found["doc_id"] % 3 == 2
    assert found["score"][foreign].min() > 0.05 and found["rejected"].tolist() == foreign.tolist()


def test_without_labels_every_text_with_letters_stays(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    assert [row.doc_id for row in language.keep_known_languages(table, language.fit_language_model(table)).collect()] == [1]


def test_fingerprints_ignore_order_and_follow_edits(docs):
    a, b = "first line here\nsecond line there", "third one"
    both = multiset.Fingerprint().add(a).add(b)
    assert str(both) == str(multiset.Fingerprint().add(b).add("second line there\nfirst line here"))
    assert str(both.edited(b, "")) == str(multiset.Fingerprint().add(a))
    data = [text or "" for text in texts()]
    for row in multiset.compare_with_next(docs, range_rows=5).collect():
        text, after = data[row.doc_id], data[(row.doc_id + 1) % len(data)]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert row.edited_fingerprint == str(multiset.Fingerprint().add(edited)) and row.n_chars == len(text)


def test_subword_lattice_equals_all_segmentations():
    vocabulary = {piece: np.log(p) for piece, p in {"a": 0.25, "b": 0.2, "ab": 0.2, "aba": 0.2, "bbab": 0.1}.items()} | {"<0x63>": np.log(0.05)}

    def ways(word):
        """Log probability and number of pieces of every segmentation."""
        if not word:
            yield 0.0, 0
        for end in range(1, len(word) + 1):
            score = vocabulary["<0x63>"] if word[:end] == "c" else vocabulary.get(word[:end])
            if score is not None:
                yield from ((score + rest, count + 1) for rest, count in ways(word[end:]))

    summed, best = subword.PieceTrie(vocabulary), subword.BestPieceTrie(vocabulary)
    for word in ["".join(letters) for size in range(1, 8) for letters in product("abc", repeat=size)]:
        scores = list(ways(word))
        assert np.exp(summed.path(word)[-1].forward) == pytest.approx(sum(np.exp(score) for score, _ in scores))
        end, top = best.path(word)[-1], max(score for score, _ in scores)
        assert end.forward == pytest.approx(top) and any(count == end.count and score == pytest.approx(top) for score, count in scores)
        assert "".join(best.best_pieces(word)) == word and len(best.best_pieces(word)) == end.count


def test_base_score_counts_all_training_words(docs, vocabularies):
    from collections import Counter
    from math import log10

    data = [likelihood.tokens_of((text or "").encode()) for text in texts()]
    counts = Counter(word for own in data[::2] for word in own)
    tokens, distinct = counts.total(), len(counts)
    model = likelihood.fit_words(docs.where("doc_id % 2 = 0"), subword.load_vocabulary(vocabularies), frequent=50)
    for row in likelihood.score_documents(docs, model).collect():
        own = data[row.doc_id]
        assert row.n_tokens == len(own) and row.n_known == sum(word in counts for word in own) and row.train_tokens == tokens
        assert row.base_score == pytest.approx(sum(log10((counts[word] + 1) / (tokens + distinct + 1)) for word in own))
        assert row.score <= 0


def test_page_text_without_template(spark):
    article = "<html><body><nav>Menu</nav><article><h1>T &amp; U</h1><p>one\n  two<p>three<section class='comments'>no</section></article><footer>f</footer>"
    plain = "<body><div>Site name</div><p>{}</p><div>All rights kept</div></body>"
    rows = [(1, "http://a.example/x", article), (2, "http://b.example/1", plain.format("first page with its own text")),
            (3, "http://b.example/2", plain.format("second page with other words")), (4, None, None), (5, "http://c.example", "")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "T & U\none two\nthree", 2: "first page with its own text", 3: "second page with other words", 4: "", 5: ""}


def test_template_is_told_from_copies(spark):
    plain = "<body><div>A site with a long name and a motto</div><p>{}</p><div>All rights kept, and a long footer besides</div></body>"
    article = "<article><p>{}</p><p>Read more on this site</p></article>"
    rows = [(i, f"http://a.example/{i}", plain.format(f"short {i // 2}") + f"<p>seen {i} times</p>") for i in range(8)]
    rows += [(10 + i, f"http://b.example/{i}", article.format(f"text {i}")) for i in range(4)]
    rows += [(20 + i, f"http://c.example/{i}", article.format("copied")) for i in range(3)]
    rows += [(30 + i, f"http://d.example/{i}", f"<article><p>quoted by both<p>text {i}</article>") for i in range(2)]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"short {i // 2}\nseen {i} times" for i in range(8)}, **{10 + i: f"text {i}" for i in range(4)},
                     **{20 + i: "copied\nRead more on this site" for i in range(3)},
                     **{30 + i: f"quoted by both\ntext {i}" for i in range(2)}}


def test_page_text_does_not_depend_on_ranges(spark):
    rows = [(i, f"http://{'ab'[i % 2]}.example/{i}", f"<div>Site</div><p>text {i}</p>") for i in range(12)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for range_rows in (1, 2048):
        assert {r.page_id: r.text for r in pages.extract_main_text(table, range_rows).collect()} == {i: f"text {i}" for i in range(12)}


def test_pages_that_differ_only_in_the_query(spark):
    rows = [(i, None if i % 3 == 0 else f"http://a.example/show?id={i}", f"<div>Site</div><p>text {i}</p>") for i in range(300)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract_main_text(table, 20).collect()} == {i: f"text {i}" for i in range(300)}


def shown(html):
    """The text blocks outside menus and the like."""
    return [text for text, _, in_chrome in pages.read_blocks(html) if not in_chrome]


def test_class_names_that_only_resemble_surroundings():
    assert shown('<title>no</title><article class="post share-enabled">one</article><div class="ad-free layout">two</div>') == ["one", "two"]
    assert shown('<div class="search-results">one</div><div class="cookie-banner">no</div><div class="left sidebar-2">no</div>') == ["one"]
    assert shown('<p>one <span class="share">5</span> two</p>') == ["one two"]


def test_end_tags_may_be_left_out():
    assert shown("<html><head><title>T</title><meta charset=utf-8><body><p>one<p>two") == ["one", "two"]
    assert shown("<head><title>T</title><div>one</div>") == shown("<head><title>T</title>one") == ["one"]
    assert shown("<div><p class=notice>no<p>one<div>two</div></div>") == ["one", "two"]
    assert shown("<ul><li class=ad>no<ul><li>no</ul><li>one<li>two</ul>three") == ["one", "two", "three"]
    assert shown("<dl><dt class=ad>no<dd>one</dl><table><tr><td class=ad>no<td>two<tr class=ad><td>no<tr><td>three</table>") == ["one", "two", "three"]


def test_empty_tables(docs, vocabularies):
    none = docs.where(F.lit(False))
    vocabulary = subword.load_vocabulary(vocabularies)
    assert simhash.near_duplicate_groups(none).isEmpty() and lines.drop_repeated_lines(none).isEmpty()
    assert suffixes.drop_repeated_strings(none).isEmpty() and packing.pack_documents(none, vocabularies).isEmpty()
    assert multiset.compare_with_next(none).isEmpty() and subword.count_tokens(none, vocabulary).isEmpty()
    assert language.identify_languages(none, language.fit_language_model(none)).isEmpty()
    assert likelihood.score_documents(docs, likelihood.fit_words(none, vocabulary)).count() == docs.count()


def test_known_words_are_not_encoded_again_when_the_encoder_is_full(vocabularies, monkeypatch):
    encoder = packing.WordEncoder(os.path.join(vocabularies, packing.VOCABULARY), limit=4)
    text = "one two three four five"
    whole, alone, one_by_one = encoder._ids(f"{text} six"), [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda word: alone.append(word) or one_by_one(word))
    encoder.encode([text])
    assert encoder.encode([f"{text} six"]) == [whole] and alone == []
