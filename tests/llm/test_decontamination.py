"""Leaked benchmark items against an alignment of every item with every document."""

import random

import pytest

from eventide.llm import decontamination


def alignment(item, text):
    """Smith-Waterman score of two word lists: 1 for an equal word, -1 for a change or a gap."""
    above, best = [0] * (len(text) + 1), 0
    for a in item:
        row = [0]
        for k, b in enumerate(text, 1):
            row.append(max(0, above[k - 1] + (1 if a == b else -1), above[k] - 1, row[-1] - 1))
        above, best = row, max(best, *row)
    return best


def edited(rng, item, share):
    out = []
    for word in item:
        kind = rng.random() / share
        out += [f"n{rng.randrange(99)}"] if kind < 0.4 else [] if kind < 0.7 else [word, f"n{rng.randrange(99)}"] if kind < 1 else [word]
    return out


@pytest.mark.parametrize("vocabulary", [12, 300])
@pytest.mark.parametrize("block_chars", [400, 8_000_000])
def test_equals_an_alignment_of_all_pairs(spark, vocabulary, block_chars):
    rng = random.Random(vocabulary)

    def words(n):
        return [f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n)]

    items = [words(n) for n in (4, 5, 6, 7, 9, 15, 20, 31, 40, 50, 70, 90)]
    docs = [words(80) for _ in range(10)]
    docs += [words(rng.randrange(30)) + edited(rng, item, share) + words(rng.randrange(30)) for item in items for share in (0.1, 0.25, 0.35, 0.5)]
    docs += [["new" if k % 4 == 3 else w for k, w in enumerate(items[-1])], [w for x in items[-2] for w in (x, "new")][:-1], []]
    want = {(d, i): score / len(item) for d, doc in enumerate(docs) for i, item in enumerate(items)
            if (score := alignment(item, doc)) >= 0.5 * len(item)} if docs else {}
    table = spark.createDataFrame([*((k, " ".join(d)) for k, d in enumerate(docs)), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (98, "w1 w2"), (99, None)], "item_id long, text string")
    got = decontamination.find_leaks(table, benchmark, block_chars=block_chars).collect()
    assert len(got) == len(want)
    assert {(r["doc_id"], r["item_id"]): pytest.approx(r["score"]) for r in got} == want


def test_long_items_with_long_insertions(spark):
    item = [f"w{k}" for k in range(300)]
    new = [f"n{k}" for k in range(70)]
    long = [f"x{k}" for k in range(5000)]
    texts = [item[:100] + new + item[100:200] + new + item[200:], long[:2500] + new + long[2500:]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long)), (3, "w1 w2 n3 n4")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 1): pytest.approx(160 / 300), (1, 2): pytest.approx(4930 / 5000), (0, 3): 0.5, (1, 3): 0.5}
