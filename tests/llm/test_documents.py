"""The text operators on small rows made up for the tests, against plain Python versions of what they state."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from quotespark.llm import bpe, language, language_model, line_rules, mixing, near_duplicates, neighbours, quality, repeated_passages, url_rules

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "zu", "no") for b in ("n", "s", "ra", "lek", "tip", "o", "mar")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, id string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [
    None, "", " \t\n", "word", "Word", prose(1, 200), prose(1, 200), prose(2, 300) + "\n" + prose(1, 40), prose(1, 199) + " changed",
    "a" * 3000, "é" * 70 + " ß 日本語 😀", prose(3, 20_000), "!!! ### $$$ | | |", "\n".join([prose(4, 12)] * 9), prose(5, 60), prose(5, 60).upper(),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns named like those the operators use inside."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None][i % 3], 1, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module", autouse=True)
def folder(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}


def test_repeated_passages_equal_brute_force(docs):
    got, seen = by_id(repeated_passages.remove_repeated_passages(docs)), set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        windows = [body[j : j + 50] for j in range(len(body) - 49)]
        gone = np.zeros(len(body), bool)
        for j, w in enumerate(windows):
            if w in seen:
                gone[j : j + 50] = True
        seen.update(windows)
        assert bytes(got[i]["kept"]) == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(body), gone.sum())


@pytest.mark.parametrize("length", [16, 100])
def test_repeated_passages_have_the_length_asked_for(docs, length):
    got, seen = by_id(repeated_passages.remove_repeated_passages(docs, length=length)), set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        windows = [body[j : j + length] for j in range(len(body) - length + 1)]
        gone = np.zeros(len(body), bool)
        for j, w in enumerate(windows):
            if w in seen:
                gone[j : j + length] = True
        seen.update(windows)
        assert bytes(got[i]["kept"]) == np.frombuffer(body, np.uint8)[~gone].tobytes()


def test_corpus_keeps_sentences_and_loses_passages_that_repeat(spark):
    sentence, passage = prose(20, 20)[:80], prose(21, 60)
    texts = [f"{prose(30, 30)} {sentence} {prose(31, 30)}", f"{prose(32, 30)} {sentence} {prose(33, 30)}", f"{prose(34, 30)}. {passage}", f"{prose(35, 30)}! {passage}"]
    rows = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    got = by_id(corpus_pipeline.cut_repeated_passages(spark, rows, ""))
    assert [got[i]["text"] for i in range(4)] == [*texts[:3], prose(35, 30) + "!"]


def test_corpus_has_one_row_for_each_id(spark):
    # Made-up rows: 1 twice the same, 2 with two texts, 3 once.
    texts = [(1, prose(40, 80)), (1, prose(40, 80)), (2, "a " + prose(41, 80)), (2, "b " + prose(42, 80)), (3, prose(43, 80))]
    rows = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, rows, "").checkpoint()
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [texts[0], texts[3], texts[4]]
    assert corpus_pipeline.cut_repeated_passages(spark, kept, "").count() == 3


def test_splitters_do_not_change_what_is_removed(docs, monkeypatch):
    want = {i: r["kept"] for i, r in by_id(repeated_passages.remove_repeated_passages(docs)).items()}
    monkeypatch.setattr(repeated_passages, "BUCKET_ANCHORS", 200)
    assert {i: r["kept"] for i, r in by_id(repeated_passages.remove_repeated_passages(docs)).items()} == want


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = by_id(near_duplicates.group_near_duplicates(docs, width=4, percent=85))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_sets_share_a_signature():
    random = np.random.default_rng(3)
    for _ in range(300):
        n = int(random.integers(1, 200))
        a = np.unique(random.integers(1, 1 << 60, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[random.random(len(a)) > 0.08], random.integers(1, 1 << 60, n // 20).astype(np.uint64)]))
        frequent = np.sort(np.unique(np.concatenate([a, b]))[random.random(len(np.union1d(a, b))) < random.random()])
        if len(b) and 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
            assert np.intersect1d(near_duplicates.signatures(a, frequent, 85), near_duplicates.signatures(b, frequent, 85)).size


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(docs)
    for i, row in by_id(bpe.decode(encoded)).items():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row["text"] == (TEXTS[i] or "")


def test_encoder_holds_no_more_words_than_it_may(monkeypatch):
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        encoder = bpe.ByteBpe(file.read())
    texts = [" ".join(f"{part}x{i}" for i in range(60)) for part in range(6)]
    expected = [encoder.encode_texts([t])[0] for t in texts]
    monkeypatch.setattr(bpe, "MAX_WORDS", 300)
    encoder.words = dict(encoder.special)
    for text, ids in zip(texts * 2, expected * 2):
        assert encoder.encode_texts([text]) == [ids] and len(encoder.words) <= 300


def test_mix_meets_its_targets_and_repeats(docs):
    first, again = (by_id(mixing.mix_sources(docs)) for _ in range(2))
    assert first == again
    taken, target = Counter(), {}
    for i, row in first.items():
        assert row["size"] == len((TEXTS[i] or "").encode().split()) and 0 <= row["taken"] <= 3 * row["size"]
        taken[i % 3] += row["taken"]
        target[i % 3] = (row["target"], row["source_size"])
    assert math.isclose(sum(t for t, _ in target.values()), sum(s for _, s in target.values()))
    longest = max(r["size"] for r in first.values())
    assert all(abs(taken[k] - t) <= longest and t <= 3 * s + 1e-6 for k, (t, s) in target.items())


def test_budget_is_met_exactly_where_it_can_be():
    sizes, counts = np.array([3, 7, 50, 1000]), np.array([40, 9, 30, 12])
    for budget in (0, 1, 3, 10, 999, 5432, 13_000):
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and budget - 2 <= (taken * sizes).sum() <= budget


def test_language_model_base_is_exact_and_scores_are_probabilities(docs):
    got = by_id(language_model.score(docs, language_model.fit(docs)))
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t in enumerate(TEXTS)}
    counts = Counter(w for words in tokens.values() for w in words)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["n_known"] == got[i]["n_tokens"] == len(words)
        assert got[i]["score"] <= 0


def test_language_model_learns_which_words_follow_each_other(spark):
    # Made-up words that start and end alike, so all but the most frequent share a class; each follows one other.
    words = [f"qa{i:03d}z" for i in range(400)]
    texts = [" ".join(words[(start + j) % 400] for j in range(60)) for start in range(0, 400, 2)]
    in_order = texts[0].split()[2:]
    shuffled = np.random.default_rng(1).permutation(in_order)
    model = language_model.fit(spark.createDataFrame(list(enumerate(texts))[1:], "doc_id long, text string"))
    fresh = spark.createDataFrame([(1, " ".join(in_order)), (2, " ".join(shuffled))], "doc_id long, text string")
    got = by_id(language_model.score(fresh, model))
    assert math.isclose(got[1]["base_score"], got[2]["base_score"]) and got[1]["score"] > got[2]["score"] + 10


def test_word_chances_add_up_to_one():
    random = np.random.default_rng(2)
    words, shares = np.arange(6, dtype=np.uint64), np.full(6, 1 / 6)
    seen = {"near": (random.integers(0, 3, 500).astype(np.uint64) << language_model.WORD_BITS) + random.choice(words, 500), "far": random.integers(0, 4, 500).astype(np.uint32), "n": np.ones(500, np.int32)}
    for before in range(4):
        for two_back in range(5):
            a, b = language_model.word_chances(seen, (np.uint64(before) << language_model.WORD_BITS) + words, np.full(6, two_back, np.uint32))
            assert math.isclose((a + b * shares).sum(), 1)


def test_word_chances_of_a_bucket_take_little_memory():
    random, n = np.random.default_rng(3), 400_000
    near, far = random.integers(0, 1 << 64, n, np.uint64), random.integers(0, 9, n).astype(np.uint32)
    counted = {"near": near.copy(), "far": far.copy(), "n": np.ones(n, np.int32)}
    tracemalloc.start()
    found = language_model.bucket_chances(counted, near, far, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 * n
    assert all(np.array_equal(f, e) for f, e in zip(found, language_model.word_chances(counted, near, far)))


def test_languages_are_told_apart(spark, docs):
    rows = [(i, ("the cat and the dog " if i % 2 else "der Hund und die Katze ") * (1 + i % 5), "en" if i % 2 else "de") for i in range(60)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = spark.createDataFrame([(1, "the dog and"), (2, "die Katze und"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {i: r["lang_pred"] for i, r in by_id(language.identify(fresh, model)).items()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language.identify(docs, model).count() == len(TEXTS)


def test_grades_and_line_rules_learn_from_ratings(spark, docs):
    # Made-up texts: even ones are prose, odd ones are strewn with marks.
    rows = [(i, prose(i, 80) if i % 2 == 0 else prose(i, 80).replace(" ", "### "), 1 - i % 2) for i in range(200)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, good int")
    grades = by_id(quality.grade(rated, quality.fit(rated.withColumnRenamed("good", "grade"), grades=2)))
    assert np.mean([grades[i]["selected"] == (i % 2 == 0) for i in grades]) > 0.95
    model = line_rules.fit(rated)
    assert np.mean([r["kept"] == (i % 2 == 0) for i, r in by_id(line_rules.judge(rated, model)).items()]) > 0.95
    odd = by_id(line_rules.judge(docs, model))
    assert odd[13]["n_dup_lines"] == 8 and odd[13]["base_failed"] and not odd[0]["kept"]


def test_samples_keep_the_shares_of_ratings(spark, monkeypatch):
    # Made-up ratings: the texts are all alike, so only the share of good ones, nine in ten, can decide.
    monkeypatch.setattr(quality, "SAMPLE_PER_GRADE", 60)
    monkeypatch.setattr(line_rules, "SAMPLE_PER_RATING", 60)
    rated = spark.createDataFrame([(i, prose(1, 80), int(i % 10 > 0)) for i in range(1000)], "doc_id long, text string, good int")
    one = rated.limit(1)
    assert quality.grade(one, quality.fit(rated.withColumnRenamed("good", "grade"), grades=2)).first()["top_probability"] > 0.75
    model = line_rules.fit(rated)
    _, features, _ = line_rules.measure([prose(1, 80).encode()])
    scores = (features @ model["weights"])[0]
    assert 1 / (1 + np.exp(scores[0] - scores[1])) > 0.75


def test_neighbours_of_a_small_table_are_exact(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((90, 8))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 8), (102, [math.nan] * 8), (120, [9.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.filter("vec_id % 20 = 0"), 5).collect()
    for q in range(0, 90, 20):
        scores = {i: float((vectors[q] * v).sum()) for i, v in enumerate(vectors) if i != q}
        want = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_neighbours_over_several_parts_are_mostly_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 400)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    monkeypatch.setattr(neighbours, "HELD_ROWS", 700)
    random = np.random.default_rng(2)
    vectors = random.standard_normal((40, 12))[random.integers(0, 40, 3200)] + 0.4 * random.standard_normal((3200, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.filter("vec_id % 20 = 0"), 10).collect()
    assert len(got) == 1600 and len({(r["query_id"], r["rank"]) for r in got}) == 1600
    hits = 0
    for q in range(0, 3200, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits >= 0.9 * 1600
    assert all(math.isclose(r["score"], vectors[r["query_id"]] @ vectors[r["vec_id"]], rel_tol=1e-9) for r in got)


def test_signatures_of_the_same_texts_are_one(spark):
    members = {1: "abc", 2: "abc", 3: "abd", 4: "ab", 5: "a", 6: "abcd", 7: "abc"}
    entries = spark.createDataFrame([(s, n) for s, nodes in members.items() for n in nodes], "signature long, node string")
    got = near_duplicates.telling_signatures(entries).collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (3, "a"), (4, "a"), (6, "a")]


def test_texts_that_share_many_signatures_meet_once(spark):
    # Texts 1 to 4 share 100 signatures; 1 and 2 are in one component already. Text 5 is too short to be like any.
    members = spark.createDataFrame([(s, n, max(n, 2)) for s in range(100) for n in range(1, 6)], "signature long, node long, component long")
    sketches = spark.createDataFrame([(n, 10 if n == 5 else 300, 0, 0, 0, 0) for n in range(1, 6)], "node long, n long, s0 long, s1 long, s2 long, s3 long")
    got = near_duplicates.meetings(members, sketches, 85).collect()
    assert sorted(map(tuple, got)) == [(1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]


def test_longer_passages_do_not_make_buckets_larger(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_ANCHORS", 200)
    rows = docs.selectExpr("doc_id AS id", "coalesce(cast(text AS binary), X'') AS body")
    total = rows.selectExpr("sum(octet_length(body))").first()[0]
    sizes = [len(repeated_passages.draw_splitters(rows, total, length)["first"]) for length in (50, 100)]
    assert sizes[1] >= sizes[0] > 1


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/x/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.net/x/1?q", "http://b.a.net/x/", "http://a.net/y", "http://a.net", "http://anet/", None, "no url", "http://c.com/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = by_id(url_rules.judge_urls(pages, rules), "page_id")
    assert [got[i]["rule"] for i in range(8)] == ["a.net/x/", "a.net/x/", "net/", None, None, None, None, None]
    assert url_rules.judge_urls(pages, rules.limit(0)).count() == 8


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        repeated_passages.remove_repeated_passages(none), near_duplicates.group_near_duplicates(none), bpe.encode(none), mixing.mix_sources(none),
        language_model.score(none, language_model.fit(none)), language.identify(none, language.fit(none)),
        quality.grade(none, quality.fit(none.selectExpr("doc_id", "text", "n as grade"), 3)),
        line_rules.judge(none, line_rules.fit(none.selectExpr("doc_id", "text", "n as good"))),
    ):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search(vectors, vectors, 5).count() == 0


def test_long_unrelated_texts_are_never_verified(spark, monkeypatch):
    pairs = []
    run = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda found, *a: pairs.append(found.count()) or run(found, *a))
    # Made-up texts of 2,000 words that all share one passage; the last is nearly the first.
    shared = prose(99, 150)
    texts = [f"{shared} {' '.join(f'{i}x{j}' for j in range(1850))}" for i in range(12)]
    texts.append(texts[0] + " more")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: r["component_id"] for i, r in by_id(near_duplicates.group_near_duplicates(rows)).items()}
    assert got == {i: i % 12 for i in range(13)} and sum(pairs) <= 1


def test_wide_sketches_never_differ_more_than_their_sets(spark):
    random = np.random.default_rng(6)
    for n, m in ((1000, 1030), (900, 1100), (2000, 2050), (500, 5000)):
        a = np.unique(random.integers(0, 1 << 62, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[: min(n, m) - 90], random.integers(0, 1 << 62, m - min(n, m) + 90).astype(np.uint64)]))
        table = spark.createDataFrame([(near_duplicates.wide_sketch(a).tolist(), near_duplicates.wide_sketch(b).tolist())], "x array<long>, y array<long>")
        pair = table.selectExpr("struct(x AS wide) AS a", "struct(y AS wide) AS b")
        apart = pair.select(near_duplicates.wide_apart("a", "b")).first()[0]
        assert apart <= len(np.setxor1d(a, b)) and (apart > 0 or max(n, m) > 2 * min(n, m))
