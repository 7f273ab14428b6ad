"""Repair of chat transcripts against a search over all edits; all chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from refpay.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SPACE = " \t\n\v\f\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """The least cost and, of the edits at that cost, the letters that come first, by trying all in that order."""
    found, queue = faults(rows), [(0, "", 0, "", "")]
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, lines
        if len(letters) > len(rows) + 4 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", at, roles + role[0], lines + f"{role}:\n"))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles, lines))
            if found[at] in ("", "truncated"):
                more = 3 if found[at] else 0
                heapq.heappush(queue, (cost + more, letters + "K", at + 1, roles + (own[:1] or "?"), lines + f"{own}:{text}\n"))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, letters + "R", at + 1, roles + role[0], lines + f"{role}:{text}\n"))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {t for t, _, _ in rows if t is not None}
    found, (cost, audit, lines) = faults(rows), cheapest(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines[:-1].encode()).hexdigest())


def made_up(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "and then", "", None, " \n", "Fine.", "Good. ", "wait…"]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]


def test_edits_equal_a_search_over_all(spark):
    every = {k: made_up(k) for k in range(150)}
    rows = [(k, *row, "clash") for k, some in every.items() for row in some]
    random.Random(1).shuffle(rows)
    found = conversations.summarize(conversations.edit_script(spark.createDataFrame(rows, SCHEMA)))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {k: expected(some) for k, some in every.items()}


def test_long_conversations_wait_in_files(spark, monkeypatch):
    texts = [(n, "ua"[n % 2], f"{n}." if n % 7 else "") for n in range(3_000)]
    big, small = conversations._Conversation("1"), conversations._Conversation("1")
    rows = [(str(n), {"u": "user", "a": "assistant"}[r], t, "" if t else "blank") for n, r, t in texts]
    small.add(rows)
    monkeypatch.setattr(conversations, "IN_MEMORY", 100)
    monkeypatch.setattr(conversations, "_STRETCH", 64)
    for k in range(0, len(rows), 50):
        big.add(rows[k : k + 50])
    assert [e for some in big.edits() for e in some] == [e for some in small.edits() for e in some]


def test_repaired_conversations_are_sound(spark):
    rows = [(k, *row, "clash") for k in range(40) for row in made_up(k + 1_000)] + [(None, 1, "user", "Hello.", None)]
    found = conversations.repaired(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "turn").collect()
    roles = {}
    for r in found:
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert roles[None] == "ua" and all(re.fullmatch("s?(ua)+", r) for r in roles.values())
    assert conversations.edit_script(spark.createDataFrame([], SCHEMA)).count() == 0
