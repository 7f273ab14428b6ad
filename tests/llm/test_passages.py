"""Cutting borrowed passages against comparing all runs of words in plain Python; all texts are made up for the tests."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from refpay.llm import passages


def brute(rows):
    first = {}
    split = [re.findall("[^ \t-\r]+", t or "") for _, t in rows]
    for (own, _), words in zip(rows, split):
        for i in range(len(words) - 12):
            run = tuple(words[i : i + 13])
            if own is not None:
                first[run] = min(own, first.get(run, own))
    found = []
    for (own, _), words in zip(rows, split):
        gone = {i + k for i in range(len(words) - 12) if own is not None and first[tuple(words[i : i + 13])] < own for k in range(13)}
        found.append((own, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize(("in_automaton", "in_piece"), [(1_500_000, 4_096), (100, 15)])
def test_cuts_equal_brute_force(spark, monkeypatch, in_automaton, in_piece):
    monkeypatch.setattr(passages, "IN_PIECE", in_piece)
    monkeypatch.setattr(passages, "IN_AUTOMATON", in_automaton)
    monkeypatch.setattr(passages, "IN_SHARD", 4_000)
    rng = random.Random(6)
    words = ["Été", "b", "B", "ccc", "d.", " e", "fff", "g"]
    shared = [[rng.choice(words) for _ in range(n)] for n in (12, 13, 14, 30, 60, 200)]
    rows = []
    for k in range(150):
        parts = [[rng.choice(words) for _ in range(rng.randint(0, 40))]]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            start = rng.randint(0, len(passage) // 2)
            parts += [passage[start : rng.randint(start, len(passage))], [rng.choice(words) for _ in range(rng.randint(0, 9))]]
        rows.append((rng.randint(-50, 500), rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += [(1_000, "same " * 40), (1_001, "same " * 30), (None, rows[0][1]), (None, None), (7, None), (8, ""), (9, " \n"), *rows[:5]]
    # The first has all runs of 13 words of the second, but not in a row.
    numbers = [str(n) for n in range(40)]
    rows += [(600, " ".join([*numbers[:20], "x", *numbers[8:]])), (601, " ".join(numbers))]
    docs = spark.createDataFrame([(*r, "old", "x", 1) for r in rows], "doc_id long, text string, kept string, shard string, row int")
    cut = passages.cut_borrowed(docs)
    assert cut.columns == ["doc_id", "text", "shard", "row", "n_words", "n_removed", "kept"]
    found = cut.select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, found), key=str) == brute(rows) and sum(r["n_removed"] for r in found) > 1_000


def test_no_documents_give_no_rows(spark):
    assert passages.cut_borrowed(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_small_batches_are_looked_up_together():
    """A lookup visits every key range, so there must not be one for each batch."""
    lookups = []

    def of(keys):
        lookups.append(len(keys))
        return np.arange(len(keys)), np.zeros(len(keys), np.int64)

    text = " ".join(map(str, range(20)))
    batches = [pa.record_batch([pa.array([k]), pa.array([text]), pa.array([k % 3])], ["doc_id", "text", "shard"]) for k in range(50)]
    owners = SimpleNamespace(of=of, again=SimpleNamespace(holds=lambda keys: np.ones(len(keys), bool)), mask=~np.uint64(0))
    docs = SimpleNamespace(mapInArrow=lambda run, schema: list(run(iter(batches))))
    rows = [r for batch in passages._exchange(docs, owners) for r in batch.to_pylist()]
    assert lookups == [50 * 8]
    assert rows == [{"source": 0, "borrower": k or None, "shard": k % 3 if k else None, "passage": text.encode()} for k in range(50)]
