"""Repeated passages against comparing all runs of words in plain Python; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from refpay.llm.repeated_passages import find_repeated_passages


@pytest.mark.parametrize("length", [2, 5, 50])
def test_repeated_passages_equal_brute_force(spark, length):
    rng = random.Random(length)
    shared = [[rng.choice("Été b B ccc d. fff g".split()) for _ in range(n)] for n in (length, length + 1, 3 * length)]
    texts = []
    for k in range(80):
        own = [f"w{k}-{n}" for n in range(rng.randint(0, 2 * length))]
        passage = rng.choice(shared)
        texts.append(rng.choice([" ", "\n "]).join(own + passage[rng.randint(0, len(passage) // 3) :] + [f"e{k}"]))
    texts += ["same " * (length + 1), "only " * length, "p q " * length, "", " "]
    split = [re.findall("[^ \t-\r]+", t) for t in texts]
    runs = [tuple(words[i : i + length]) for words in split for i in range(len(words) - length + 1)]
    again = {run for run in set(runs) if runs.count(run) > 1}
    wanted = [[w for j, w in enumerate(words) if not any(tuple(words[i : i + length]) in again for i in range(max(0, j - length + 1), j + 1))] for words in split]

    found = find_repeated_passages(spark.createDataFrame([(t,) for t in texts], "text string"), length)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    gone = found.marked(np.concatenate(data), np.cumsum([0, *map(len, data)]))
    kept = [bytes(d[~g]).decode().split() for d, g in zip(data, np.split(gone, np.cumsum([*map(len, data)])[:-1]))]
    assert kept == wanted and sum(map(len, kept)) < sum(map(len, split))
