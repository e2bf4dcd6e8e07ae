"""The prefix tree of conversations against a tree built from all starts. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm.conversation_trie import ROOT, ZFastTrie, ends_digests, conversation_paths, prefix_trie

SCHEMA = "conv_id long, position long, role string, text string, depth string, name string, words string"


def frame(spark, convs):
    rows = [(c, k, role, text) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None) for c, turns in convs.items() if not turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


def tree(convs):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, out = {}, {}, set()
    for start in sorted(members, key=len, reverse=True):
        m, below = members[start], children[start]
        leaves[start] = sum(leaves[b] for b in below) or 1
        saved[start] = sum(saved[b] for b in below) + (len(m) - 1) * (len((start[-1][1] or "").split()) if start else 0)
        ends = ",".join(map(str, sorted(c for c in m if len(convs[c]) == len(start))))
        out.add((min(m), len(start), min(members[start[:-1]]) if start else None, len(m), len(below), leaves[start], saved[start],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def convs():
    rng = random.Random(3)
    some = {c: [(rng.choice("ua"), rng.choice(["hi", "go on", "a b c"])) for _ in range(rng.randrange(9))] for c in range(-40, 400)}
    long = [("u", f"turn {k}") for k in range(700)]
    return some | {1000: long, 1001: long[:333], 1002: long[:-1] + [("a", "other")], 1003: [], 1004: [("a", "bc")], 1005: [("ab", "c")],
                   1006: [("u", "")], 1007: [("", "u")], 1008: [("u", "x " * 50_000)]}


@pytest.mark.parametrize("batch_turns", [50, 200_000])
def test_nodes_equal_those_of_all_starts(spark, convs, batch_turns):
    got = prefix_trie(frame(spark, convs), batch_turns).collect()
    assert {tuple(r) for r in got} == tree(convs) and len(got) == len(tree(convs))


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "u", None), (1, 0, "u", None), (None, 0, "u", "a"), (2, 0, "", "a")]
    got = prefix_trie(spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)).collect()
    assert {tuple(r) for r in got} == tree({1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_are_hashed_in_order_across_ranges(spark):
    ids = [*range(-5000, 9000, 3)]
    paths = conversation_paths(frame(spark, {c: [] for c in ids}))
    (row,) = ends_digests(paths).collect()
    assert row["ends_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_exit_node_is_where_the_shared_start_ends():
    rng = random.Random(11)
    trie, known = ZFastTrie(), [[]]
    for c in range(500):
        turns = [rng.choice("xy") for _ in range(rng.randrange(12))]
        path = [ROOT] + [str(turns[:d]).encode() for d in range(1, len(turns) + 1)]
        node, shared = trie.exit_node(path)
        want = max(next((d for d, (a, b) in enumerate(zip(k, turns)) if a != b), min(len(k), len(turns))) for k in known)
        assert shared == want and node.top < shared <= node.end
        trie.insert(c, path, [0] * len(path))
        known.append(turns)
