"""The stages that turn documents into token ids, on rows with missing labels and ids; all texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def words(seed: int, sounds: str = "ba lo mi", count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(sounds.split(), k=3)) for _ in range(count))


def test_documents_without_any_label_stay(spark):
    texts = [words(1), "é", "한", None, "", "12 !?", " \n"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2] and kept.columns == docs.columns


def test_missing_labels_are_filled_in(spark):
    sounds = {"aa": "ba lo mi", "bb": "tsch rung keit"}
    rows = [(k, words(k, sounds[lang]), lang if k < 80 else None) for k in range(100) for lang in ["aa" if k % 2 else "bb"]]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows + [(100, "12", "aa")], SCHEMA), "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {k: "aa" if k % 2 else "bb" for k in range(100)}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (words(k) for k in range(4))
    rows = [(5, a), (1, a), (1, b), (2, c), (2, c), (None, d), (None, d), (None, a), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted([(1, a), (1, b), (2, c), (0, d), (3, ""), (3, "")])


def test_repeated_passages_of_short_words_are_cut(spark):
    """A passage of 52 words has fewer than 400 bytes here."""
    passage = " ".join(w[:5] for w in words(7, count=52).split())
    texts = [f"{words(k)} {passage} {words(k + 100)}" for k in range(3)] + [words(20), None]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert len(passage) < 400 and [cut[k]["text"] for k in range(5)] == [t and t.replace(passage, "") for t in texts]
    assert [cut[k]["n_chars"] for k in range(3)] == [len(t) - len(passage) for t in texts[:3]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's file")
def test_stages_follow_one_another(spark, tmp_path):
    """Ids may be missing and columns may have names that the stages use themselves."""
    passage = words(50, count=90)
    texts = [f"{words(k)} {passage} {words(k + 100)}" for k in range(6)]
    rows = [(k or None, t, "aa" if k % 2 else None, "web", len(t), "x", "y") for k, t in enumerate(texts)]
    rows += [(7, texts[1], "aa", "web", len(texts[1]), "x", "y"), (8, None, None, None, None, None, None), (9, "12 !?", "aa", "web", 5, "x", "y")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _copies string, _row string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == {None, 1, 2, 3, 4, 5}
    assert not any(passage in r["decoded"] for r in found) and all(len(r["ids"]) for r in found)


def test_labelled_documents_may_lack_an_id(spark):
    rows = [(1, words(1), "aa"), (2, words(2, "tsch rung"), "bb"), (None, words(3), "aa"), (None, words(4), "bb")]
    assert corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").count() == 4
