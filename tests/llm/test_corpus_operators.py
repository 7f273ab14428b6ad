"""The corpus operators against brute force, exact round trips and held-out rows; all texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refpay.llm import bpe, fingerprints, key_sets, language, mixing, near_duplicates, ngram_model, sharding, suffix_dedup, toxicity, vector_search
from refpay.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "harbor lantern willow copper meadow signal thunder velvet orchard cobalt ember quartz ripple saddle timber".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, a null id and repeated ids, with a column whose name clashes."""
    base = prose(1, 200)
    texts = [base, base, base.replace("harbor", "Harbor"), base + " one more", prose(2, 150), prose(3, 300), "", None, "  \t\n", "1234 !!", "é" * 900, "ab" * 700, "İΣ <|endoftext|> ß", prose(2, 150)]
    rows = [(k, t, None if t is None else "xx", ["a", "b", None][k % 3], "old") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", None, "a", None), (4, "id again", None, "b", None)], SCHEMA)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (fingerprints.compare_with_edits(none), mixing.mix(none), near_duplicates.find_groups(none), suffix_dedup.cut_repeats(none), language.identify(none, language.train_on(none, F.lit(True)))):
        assert result.count() == 0
    assert ngram_model.score(none, ngram_model.train(none)).count() == 0


def test_fingerprints_follow_the_next_document(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs.where("doc_id < 7")).dropDuplicates(["doc_id"]).collect()}
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[0]["near_next"] == 1.0
    assert rows[5]["near_edited"] > rows[3]["near_next"]
    assert fingerprints.compare_with_edits(docs).count() == docs.count()


def test_fill_comes_as_close_as_can_be(monkeypatch):
    rng = random.Random(5)
    for case in range(400):
        monkeypatch.setattr(mixing, "FIRST_ROOM", rng.choice([8, 64, 4_096]))
        lengths = np.array(rng.sample(range(1, 60), rng.randint(1, 5)))
        counts = np.array([rng.randint(1, 6) for _ in lengths])
        budget = rng.randint(0, int(lengths @ counts) + 5)
        took = mixing.fill(budget, lengths, counts)
        sums = {0}
        for n in np.repeat(lengths, counts).tolist():
            sums |= {s + n for s in sums}
        assert (0 <= took).all() and (took <= counts).all() and took @ lengths == max(s for s in sums if s <= budget)


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None if k % 2 else 7, prose(k, 20 + k % 9), "a", "clash", k) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies string, number int")
    taken = mixing.mixed(docs)
    words = sum(len(r["text"].split()) for r in taken.collect())
    assert taken.columns == docs.columns and abs(words - 1.5 * sum(len(r[1].split()) for r in rows)) < 1


def test_mix_is_repeatable_and_bounded(docs):
    a, b = (sorted(map(str, mixing.mix(docs).collect())) for _ in range(2))
    assert a == b and len(a) == docs.count()
    assert mixing.mixed(docs).columns == docs.columns


def test_bpe_equals_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = bpe.WordBpe(open(path, encoding="utf-8").read()), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["th", "ing", "É", "é", "Σ", "İ", "ß", "\x1c", "\x85", " ", "\n", "'S", "½", "<|endoftext|>", "😀", "한", "!!", "\x00", "a" * 50]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)] + ["", "a" * 5000, prose(4, 500)]
    for text, ids in zip(texts, own.encode_batch(texts, {})):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted and own.decode(ids) == library.decode(wanted, skip_special_tokens=False)
    assert bpe.encode(docs, open(path, encoding="utf-8").read()).count() == docs.count()


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(9), []
    for k in range(60):
        words = (prose(k, 80) if k % 5 == 0 else texts[-1]).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(1000)}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_large_bands_are_compared_in_pieces(spark, monkeypatch):
    """Short texts in few words share many bands without being alike, and each band is cut into many pieces."""
    monkeypatch.setattr(near_duplicates, "PIECE", 2)
    texts = [" ".join(random.Random(k).choices(WORDS[:3], k=9)) for k in range(80)]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_bins_never_differ_more_than_their_sets(spark):
    rng, rows = np.random.default_rng(2), []
    for own in (0, 3, 60, 5_000):
        shared, a, b = (np.unique(rng.integers(0, 2**64 - 1, n, np.uint64)) for n in (300, own, own))
        rows.append((len(a) + len(b), *(near_duplicates.parity(np.concatenate([shared, x])).tolist() for x in (a, b))))
    found = spark.createDataFrame(rows, "most long, a array<long>, b array<long>").select("most", near_duplicates.differing(F.col("a"), F.col("b"))).collect()
    assert all(n <= most for most, n in found) and found[0][1] == 0 and found[2][1] > 100


def test_odd_rows_have_no_near_duplicates(docs):
    rows = {r["doc_id"]: r for r in near_duplicates.find_groups(docs, words=2).collect()}
    assert rows[0]["component_id"] == rows[1]["component_id"] == rows[2]["component_id"] == rows[3]["component_id"] == 0
    assert rows[6]["kept"] and rows[7]["n_shingles"] == 0 and rows[None]["component_id"] is None and rows[13]["component_id"] == 4


def cut_by_brute_force(texts: list[bytes]) -> list[tuple[int, int, int, bytes]]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for p in range(len(t) - 399):
            seen[t[p : p + 400]] = seen.get(t[p : p + 400], 0) + 1
    wanted = []
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        wanted.append((len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(wanted)


def cut_rows(docs) -> list[tuple[int, int, int, bytes]]:
    return sorted((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in suffix_dedup.cut_repeats(docs).collect())


def test_repeated_strings_equal_brute_force(docs):
    wanted = cut_by_brute_force([(r["text"] or "").encode() for r in docs.collect()])
    assert cut_rows(docs) == wanted and sum(w[1] for w in wanted) > 0
    assert suffix_dedup.without_repeats(docs).where("text is null").count() == 1


def test_strings_with_two_characters_swapped_are_no_repeats(spark):
    report = " after extra time. " + prose(20, 70)[:381]
    texts, rng = ["The match ended 3-1" + report, "The match ended 1-3" + report], random.Random(21)
    for k in range(100):
        text = list(prose(30 + k, 80)[:420])
        texts.append("".join(text))
        a, b = rng.sample(range(20, 400), 2) if k % 2 else (200 + k, 202 + k)
        text[a], text[b] = text[b], text[a]
        texts.append("".join(text))
    wanted = cut_by_brute_force([t.encode() for t in texts])
    assert cut_rows(spark.createDataFrame([(t,) for t in texts], "text string")) == wanted
    assert sum(w[1] for w in wanted) >= 800


def test_sequences_find_and_return_their_values():
    rng = np.random.default_rng(1)
    for count, bits in ((0, 20), (1, 64), (5_000, 20), (5_000, 64)):
        values = np.unique(rng.integers(0, 2**bits - 1, count, np.uint64))
        sequence = EliasFano.of(values, bits)
        assert (sequence.get(np.arange(len(values))) == values).all()
        asked = np.concatenate([values, rng.integers(0, 2**bits - 1, 300, np.uint64)])
        places = {int(v): k for k, v in enumerate(values)}
        assert sequence.find(asked).tolist() == [places.get(int(v), -1) for v in asked]


def test_values_of_a_narrow_range_are_found_in_few_steps():
    values = np.unique(np.random.default_rng(2).integers(7 << 55, 8 << 55, 5_000, np.uint64))
    sequence = EliasFano.of(values, 64)
    _, together = np.unique((values - values[0]) >> np.uint64(sequence.low_bits), return_counts=True)
    assert together.max() < 20
    assert (sequence.get(np.arange(len(values))) == values).all()
    assert sequence.find(np.concatenate([values, values[:1] - 1, values[-1:] + 1, np.array([0, 2**64 - 1], np.uint64)])).tolist() == [*range(len(values)), -1, -1, -1, -1]


def test_stored_sequences_keep_only_what_their_use_needs():
    values = EliasFano.of(np.arange(0, 90_000, 9, dtype=np.uint64), 20)
    searched, read = key_sets.as_parts("x", values), key_sets.as_parts("x", values, by_place=True)
    assert "x.ones" not in searched and "x.zeros" not in read
    assert key_sets.sequence("x", searched).find(np.array([18, 19], np.uint64)).tolist() == [2, -1]
    assert key_sets.sequence("x", read).get(np.array([2, 9_999])).tolist() == [18, 89_991]


def test_language_model_prefers_text_like_its_own(spark, docs):
    model = ngram_model.train(spark.createDataFrame([(prose(7, 3_000),), ("willow copper meadow " * 400,)], "text string"))
    rated = {r["doc_id"]: r for r in ngram_model.score(spark.createDataFrame([(1, "willow copper meadow"), (2, "meadow copper willow"), (3, None)], "doc_id long, text string"), model).collect()}
    assert rated[1]["score"] > rated[2]["score"] and rated[1]["base_score"] == pytest.approx(rated[2]["base_score"])
    assert (rated[3]["n_tokens"], rated[3]["n_known"]) == (1, 1)
    assert ngram_model.score(docs, model).count() == docs.count()


def test_language_model_knows_what_it_read_once(spark):
    words = [f"w{k}" for k in range(300)]
    once, again = " ".join(words), " ".join(reversed(words))
    model = ngram_model.train(spark.createDataFrame([(once,)], "text string"))
    rated = {r["doc_id"]: r for r in ngram_model.score(spark.createDataFrame([(1, once), (2, again)], "doc_id long, text string"), model).collect()}
    assert rated[1]["base_score"] == pytest.approx(rated[2]["base_score"])
    assert rated[1]["score"] > rated[2]["score"] + 300


def test_probabilities_after_a_frequent_context_sum_to_one():
    keys, counts = np.arange(1_000, dtype=np.uint64), np.ones(1_000, np.int64)
    counts[0] = 10**9
    level = ngram_model._level(keys, counts)
    chances = 10.0 ** (-level["codes"].astype(float) / ngram_model.CODE_STEPS)
    assert chances[1:].max() < 1e-9 and chances.sum() + level["left"][0] == pytest.approx(1)


def test_languages_are_told_apart(spark, docs):
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["tsch", "rung", "keit"]}
    rows = [(k, " ".join("".join(random.Random(k * 99 + n).choices(sounds[lang], k=3)) for n in range(40)), lang) for k in range(200) for lang in ["aa" if k % 2 else "bb"]]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.train_on(texts, F.col("doc_id") < 100)
    assert language.identify(texts.where("doc_id >= 100"), net).where("lang_pred = lang").count() == 100
    odd = {r["doc_id"]: r for r in language.identify(docs.where("doc_id > 4"), net).collect()}
    assert all(odd[k]["lang_pred"] == "und" and odd[k]["score"] == 0.0 for k in (6, 7, 8, 9)) and odd[10]["lang_pred"] != "und"


def test_numbers_are_not_words_in_disguise():
    assert toxicity.fold("455 or $50, 1457!").split() == ["or"]
    assert toxicity.fold("gr0bian @bc a455b").split() == ["grobian", "abc", "aassb"]


def test_toxic_words_are_found_in_disguise(spark, docs):
    rows = [(k, prose(k, 60) + (" you gr0bian and grobian" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(texts.drop("toxic"), texts.select("doc_id", "toxic"), F.lit(True))
    disguised = spark.createDataFrame([(1, prose(901, 60) + " GRÖBI4N grоbian"), (2, prose(902, 60)), (3, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["predicted"] for r in toxicity.score(disguised, lexicon).collect()} == {1: 1, 2: 0, 3: 0}
    assert toxicity.score(docs, toxicity.Lexicon({})).where("predicted = 0").count() == docs.count()


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for k in range(400)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, []), (None, [1.0])]
    vectors = vector_search.quantise(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=10).collect()
    whole = {k: [int(1024 * x // 1) for x in v] for k, v in [*rows, (1003, [])]}
    for q in (0, 100, 200, 300):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)[:10]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]


def test_vector_search_over_many_shards_copies_no_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    points = np.random.default_rng(5).integers(-9, 10, (400, 4))
    vectors = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(points)], "vec_id long, vector array<double>")
    top = vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=5)
    found = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in top.collect())
    best = {q: sorted((-int(points[q] @ points[k]), k) for k in range(400) if k != q)[:5] for q in range(0, 400, 20)}
    assert found == [(q, n, k, -s) for q in best for n, (s, k) in enumerate(best[q], 1)]
    # A copy of the queries for each shard would grow with the square of the table, and be broadcast through the driver.
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_shards_share_slots_and_keep_them(docs):
    names = [f"s{k}" for k in range(7)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    assert max(map(before.count, range(7))) - min(map(before.count, range(7))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 200
    placed = sharding.place(docs, F.col("doc_id"), names, 1009)
    assert placed.count() == docs.count() and placed.columns == [*docs.columns, "slot", "shard"]
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1000)
