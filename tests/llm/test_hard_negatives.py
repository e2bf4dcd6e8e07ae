"""Hard negatives against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, block string, id string, score string, anchor string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)


def brute(rows):
    usable = [r for r in rows if None not in r and all(v is not None and np.isfinite(v) for v in r[2])]
    width = max((len(r[2]) for r in usable), default=0)
    x = np.array([np.floor(256 * np.array([*np.float32(r[2]), *[0] * (width - len(r[2]))], "f8")) for r in usable]).astype("i8")
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        s = x @ x[a]
        order = [i for i in np.lexsort((ids, -s)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * s[p] <= 100 * s[i] <= 90 * s[p]][:10]
            out += [(ids[a], ids[p], k, ids[i], s[p], s[i]) for k, i in enumerate(fits, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    near = lambda c, spread: [float(v) for v in np.float32(centres[c] + spread * rng.normal(size=8))]
    out = [(i, int(rng.integers(3)), near(i % 6, 0.3)) for i in range(600)]
    out += [(600 + i, i % 3, near(0, 0.0)) for i in range(150)]  # one vector many times: equal scores
    return out + [(800, 1, None), (810, None, near(1, 1)), (None, 1, near(1, 1)), (820, 1, [float("nan")] * 8), (830, 1, [None] * 8),
                  (840, 1, [float("inf")] * 8), (850, 2, []), (860, 2, [1.0, 2.0]), (870, 0, [0.0] * 8), (880, 7, near(2, 1))]


@pytest.mark.parametrize("block_rows, tile_blocks", [(7, 5), (512, 128)])
def test_equal_those_of_all_scores(spark, rows, block_rows, tile_blocks, monkeypatch):
    monkeypatch.setattr(hn, "TILE_BLOCKS", tile_blocks)
    monkeypatch.setattr(hn, "TILE_SEARCHES", 40 if tile_blocks == 5 else hn.TILE_SEARCHES)
    got = hn.hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    assert sorted(map(tuple, got)) == brute(rows) and len(got) > 1000


def test_few_rows(spark):
    assert hn.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    one = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0])]
    assert [tuple(r) for r in hn.hard_negatives(frame(spark, one), F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hn.hard_negatives(frame(spark, one[:2]), F.lit(True)).count() == 0


def test_zone_maps_spare_anchors_most_blocks(spark, rows):
    # Six groups far apart: an anchor's bounds rule out blocks of other groups.
    far = [(i, i % 2, [float(4 * (k == i % 6)) + 0.01 * (i % 7) for k in range(6)]) for i in range(600)]
    blocks = hn.write_blocks(frame(spark, far), F.col("vec_id") == 0, block_rows=20)
    (anchor,) = hn.anchor_searches(blocks).collect()
    zones = blocks.select("low", "high").collect()
    upper = hn.bounds(np.array([anchor["vector"]]), *(np.array([z[c] for z in zones]) for c in ("low", "high")))[1]
    assert 0 < (upper >= anchor["least"]).sum() < len(zones) / 2


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dims, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.stack(np.meshgrid(*[range(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = [k.tobytes() for k in hn.hilbert_keys(cells, bits)]
        path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
