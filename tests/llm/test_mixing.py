"""Mixing sources: exact targets, quotas that add up, pieces that give back the texts."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing

SCHEMA = "doc_id long, source string, text string, shard string, number string, size string, target string, words string"


def table(spark, rows):
    """Documents with columns whose names clash with those the operator adds."""
    return spark.createDataFrame([(i, s, t, "x", "x", "x", "x", "x") for i, s, t in rows], SCHEMA)


def filled(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets found by dealing out again and again what full sources leave."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sizes)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in open_}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", "Z", None]), " ".join(f"w{i}.{k}" for k in range(rng.randrange(1, 400)))) for i in range(300)]
    return rows + [(300, "b", None), (301, "b", ""), (302, "b", " \n"), (303, "only", "one"), (304, "a", "  led by\tspace\n"),
                   (305, "a", "same text"), (305, "a", "same text"), (306, "a", " ".join(f"long{k}" for k in range(60_000))),
                   (307, "empty source", ""), (None, "b", "without an id")]


def sizes_of(docs):
    size = defaultdict(int)
    for _, source, text in docs:
        size[source] += len((text or "").split())
    return {s: size[s] for s in sorted(size, key=lambda s: (s is None, s))}


def test_targets_equal_repeated_dealing(spark, docs):
    for sizes in (sizes_of(docs), {"a": 10, "b": 10}, {"a": 1000, "b": 1, "c": 0}, {"x": 0}, {None: 5}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
        assert got == pytest.approx(filled(sizes))


def test_quotas_of_shards_add_up(spark):
    counts = [100_000, 0, 1, 63, 64, 65, 5000]
    shards = mixing.shard_quotas(spark.createDataFrame([(counts,)], "count array<long>"), 4).orderBy("shard").collect()
    total, at = sum(counts), [0] * len(counts)
    assert len(shards) == 16
    for row in shards:
        assert row["first"] == at and min(row["count"]) >= 0 and abs(sum(row["count"]) - total / 16) < 1
        at = [a + c for a, c in zip(at, row["count"])]
    assert at == counts


def test_halves_are_drawn_without_replacement(spark):
    # Of 4 and 2 blocks, 3 go left: the second source gives 0, 1 or 2 of them in 4, 12 and 4 of 20 ways.
    seen = [0, 0, 0]
    quotas = spark.createDataFrame([([4, 2],)], "count array<long>")
    trials = None
    for seed in range(60):
        half = mixing.shard_quotas(quotas, 1, seed).where("shard = 0")
        trials = half if trials is None else trials.unionAll(half)
    for row in trials.collect():
        assert sum(row["count"]) == 3
        seen[row["count"][1]] += 1
    assert all(abs(n - 60 * p) < 15 for n, p in zip(seen, (0.2, 0.6, 0.2)))


def test_mix_meets_targets_and_gives_back_the_texts(spark, docs):
    frame, settings = table(spark, docs), dict(block_words=128, shard_blocks=50, docs_per_bucket=20)
    mixed = mixing.mix(frame, **settings)
    rows = [r.asDict() for r in mixing.with_texts(mixed, frame).collect()]
    assert sorted(map(str, rows)) == sorted(str(r.asDict()) for r in mixing.with_texts(mixing.mix(frame, **settings), frame).collect())
    taken, sizes = defaultdict(int), sizes_of(docs)
    for r in rows:
        taken[r["source"]] += r["words"]
        assert len(r["text"].split()) == r["words"]
    for source, target in filled(sizes).items():
        assert abs(taken[source] - target) <= max(1, min(128, sizes[source] / 256))
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["position"])
    assert len(shards) > 8 and all(sorted(p) == list(range(len(p))) for p in shards.values())
    # Where all of a document is taken at least once, its distinct pieces are its text.
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r["doc_id"]][r["first_word"]] = r["text"]
    whole = [(i, t) for i, _, t in docs if i != 305 and t and sum(len(x.split()) for x in pieces[i].values()) == len(t.split()) > 0]
    assert len(whole) > 100 and all("".join(pieces[i][k] for k in sorted(pieces[i])) == t for i, t in whole)


def test_no_document_is_taken_more_than_twice(spark, docs):
    pieces = mixing.dealt_pieces(table(spark, docs), block_words=128, shard_blocks=50)
    used = F.sum(F.when(F.col("shard").isNotNull(), F.col("words")))
    per = pieces.groupBy("_row", "size").agg(F.coalesce(used, F.lit(0)).alias("taken")).collect()
    assert len(per) == len(docs) and all(r["taken"] <= 2 * r["size"] for r in per)


def test_empty_table(spark):
    frame = table(spark, [])
    assert mixing.mix(frame).count() == 0 and mixing.dealt_pieces(frame).count() == 0
    assert mixing.mix(table(spark, [(1, None, None)])).count() == 0
    assert re.match("shard", mixing.mix(frame).columns[0])
