"""Hard negatives for contrastive training: rows that look like an anchor's positives but carry another label.

Vectors are ordered along a Hilbert curve and written as Parquet blocks, one row per block, with the least and
greatest value of each dimension beside them (a zone map). Interval arithmetic on a zone map gives bounds
for the inner product of an anchor with any row of the block, so an anchor only meets blocks that can
hold a score it looks for. Zone maps are read without the vectors; then the chosen
blocks are read and compared with their anchors by matrix products.

All scores are exact integers. Anchors meet blocks in tiles of bounded size, each tile keeps the few best
rows of each anchor, and these are merged; no anchor or block is compared with all others in one task.

Odd input: rows with a null id, label or vector, or a null or infinite component or NaN, take no part; shorter vectors
count as padded with zeros; repeated rows are separate rows; ties go to the smaller id; other columns are
ignored; without anchors or partners there are no rows. Scaled components are held within ``LARGEST``, so that
products of vectors of up to 8,192 dimensions are exact.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans.ordering import checkpoint_dir, cut_lineage
from eventide.plans.shipping import ship_package

SCALE = 256
LARGEST = 2**20
POSITIVES, NEGATIVES = 5, 10
# Percent of the positive's score that a hard negative's score may have.
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ROWS = 512
ROW_BITS = 10  # a row's number is its block's number, then its place in the block
# Blocks and searches that meet in one task, and searches whose scores with a block are held at once.
TILE_BLOCKS, TILE_SEARCHES, SLICE = 128, 16384, 512
NO_SCORE = -(2**62)

ZONES = "low array<int>, high array<int>"
ROWS = "ids array<long>, labels array<long>, anchors array<boolean>, vectors array<int>"
# A search: an anchor, the positive it is for (none yet while positives are sought), and the scores it looks for.
FOR = "anchor_row long, anchor_id long, positive long, positive_id long, positive_score long"
SEARCH = f"{FOR}, label long, vector array<int>, least long, most long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of each row of ``cells`` (rows x dimensions, values below 2 ** ``bits``), as bytes.

    The transposed form of the curve: undo the turns and flips from the highest bit down, then take the Gray code.
    """
    x = cells.astype("u4").T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        q, low = np.uint32(1 << bit), np.uint32((1 << bit) - 1)
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low).astype("u4")
            x[0] ^= np.where(flip, low, swap).astype("u4")
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint32(1 << bit), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= turn
    planes = np.stack([(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.reshape(bits * n, -1).T.astype("u1"), axis=1)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix of ``width`` columns, short rows padded with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width), "i4")
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact in floating point below 2 ** 53."""
    return (a.astype("f8") @ b.T.astype("f8")).astype("i8")


def bounds(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible product of each row of ``x`` with any vector in each zone."""
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def write_blocks(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write (vec_id, label, embedding) as Hilbert-ordered blocks with zone maps, and read them back."""
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                    F.transform("embedding", lambda x: F.floor(held(x)).cast("int")).alias("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Four cells per dimension, cut at zero and at the usual size of a component of a unit vector.
        usual = scale / math.sqrt(width)
        for batch in batches:
            keys = hilbert_keys(np.digitize(_matrix(batch.column("vector"), width), [-usual, 0, usual]), 2)
            yield batch.append_column("key", pa.array([k.tobytes() for k in keys], pa.binary()))

    def block(rows: pa.Table) -> pa.RecordBatch:
        x = _matrix(rows.column("vector"), width)
        cells = {"low": x.min(0), "high": x.max(0), "ids": rows.column("vec_id").to_numpy(), "labels": rows.column("label").to_numpy(),
                 "anchors": rows.column("anchor").to_numpy(), "vectors": x.ravel()}
        return pa.RecordBatch.from_pydict({name: pa.array([values]) for name, values in cells.items()})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            while n + len(batch) >= block_rows:
                yield block(pa.Table.from_batches([*waiting, batch.slice(0, block_rows - n)]))
                batch, waiting, n = batch.slice(block_rows - n), [], 0
            waiting, n = [*waiting, batch], n + len(batch)
        if n:
            yield block(pa.Table.from_batches(waiting))

    keyed_rows = rows.mapInArrow(keyed, "vec_id long, label long, anchor boolean, vector array<int>, key binary")
    ordered = keyed_rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
    path = f"{checkpoint_dir(spark).rstrip('/')}/vector-blocks-{uuid.uuid4().hex}"
    numbered = ordered.mapInArrow(blocks, f"{ZONES}, {ROWS}").select(F.monotonically_increasing_id().alias("block"), "*")
    numbered.write.parquet(path)
    return spark.read.schema(f"block long, {ZONES}, {ROWS}").parquet(path)


def _rows(block: dict[str, pa.Scalar]) -> tuple[np.ndarray, ...]:
    """Row numbers, ids, labels and vectors of a block."""
    ids, labels, vectors = (block[c].values.to_numpy() for c in ("ids", "labels", "vectors"))
    return (block["block"].as_py() << ROW_BITS) + np.arange(len(ids)), ids, labels, vectors.reshape(len(ids), -1)


def anchor_searches(blocks: DataFrame, k: int = POSITIVES) -> DataFrame:
    """A search for the ``k`` positives of each anchor, from the ``k``-th best score in its own block upwards."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                block = {name: batch.column(name)[at] for name in batch.schema.names}
                row, ids, labels, x = _rows(block)
                who = np.flatnonzero(block["anchors"].values.to_numpy(zero_copy_only=False))
                score = np.where(labels == labels[who, None], products(x[who], x), NO_SCORE)
                score[np.arange(len(who)), who] = NO_SCORE  # an anchor is not its own partner
                least = np.sort(score, axis=1)[:, -k] if len(ids) >= k else np.full(len(who), NO_SCORE)
                none = np.zeros(len(who), "i8")
                yield pa.RecordBatch.from_pydict({
                    "anchor_row": row[who], "anchor_id": ids[who], "positive": none, "positive_id": none, "positive_score": none,
                    "label": labels[who], "vector": pa.array(list(x[who]), pa.list_(pa.int32())), "least": least, "most": none - NO_SCORE})

    return blocks.drop("low", "high").mapInArrow(search, SEARCH)


class Best:
    """The ``k`` best partners of each search, the smaller id first among equal scores."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()  # ``least`` rises: a search with k partners only takes as good ones
        self.search, self.score, self.id = (np.empty(0, "i8") for _ in range(3))

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        search, score, ids = (np.concatenate(p) for p in zip((self.search, self.score, self.id), *found))
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        self.search, self.score, self.id = (c[place < self.k] for c in (search, score, ids))
        full = place == self.k - 1
        self.least[search[full]] = score[full]


def best_partners(searches: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each search: those with the anchor's label, or those with another one.

    Adds ``rank``, ``id`` and ``score`` to the columns of ``FOR``.
    """
    n_searches, n_blocks = searches.count(), blocks.count()
    # Small inputs are spread over the session's cores as well.
    tiles = max(math.ceil(n_blocks / TILE_BLOCKS), min(n_blocks, searches.sparkSession.sparkContext.defaultParallelism), 1)
    parts = max(math.ceil(n_searches / TILE_SEARCHES), 1)
    of_block, of_search = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("block", tiles), ("anchor_row", parts)))
    dealt = searches.withColumn("part", of_search).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    zones = (blocks.select("block", "low", "high", of_block.alias("tile"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))

    def choose(wanted: pa.Table, zones: pa.Table) -> pa.Table:
        """The blocks that some search has to read."""
        needed = np.zeros(len(zones), bool)
        if len(wanted) and len(zones):
            low, high = (np.array(zones.column(c).to_pylist()) for c in ("low", "high"))
            x, least, most = _matrix(wanted.column("vector"), low.shape[1]), *(wanted.column(c).to_numpy()[:, None] for c in ("least", "most"))
            for a in range(0, len(x), SLICE):
                lower, upper = bounds(x[a:a + SLICE], low, high)
                needed |= ((upper >= least[a:a + SLICE]) & (lower <= most[a:a + SLICE])).any(0)
        return zones.select(["block", "part"]).filter(pa.array(needed))

    def compare(wanted: pa.Table, read: pa.Table) -> pa.Table:
        least, most, label, own = (wanted.column(c).to_numpy() for c in ("least", "most", "label", "anchor_row"))
        best = Best(least, k)
        for at in range(len(read) if len(wanted) else 0):
            block = {name: read.column(name)[at] for name in read.column_names}
            row, ids, labels, y = _rows(block)
            if at == 0:
                x = _matrix(wanted.column("vector"), y.shape[1])
            lower, upper = bounds(x, *(block[c].values.to_numpy()[None] for c in ("low", "high")))
            wanting = np.flatnonzero((upper[:, 0] >= best.least) & (lower[:, 0] <= most))
            found = []
            for a in range(0, len(wanting), SLICE):
                who = wanting[a:a + SLICE]
                score = products(x[who], y)
                i, j = np.nonzero((score >= best.least[who, None]) & (score <= most[who, None])
                                  & ((labels == label[who, None]) == same_label) & (row != own[who, None]))
                found.append((who[i], score[i, j], ids[j]))
            best.add(found)
        out = wanted.select([c.split()[0] for c in FOR.split(", ")]).take(pa.array(best.search))
        return out.append_column("id", pa.array(best.id)).append_column("score", pa.array(best.score))

    by = ("part", "tile")
    chosen = dealt.groupBy(*by).cogroup(zones.groupBy(*by)).applyInArrow(choose, "block long, part int")
    read = blocks.drop("anchors").join(chosen, "block").withColumn("tile", of_block)
    found = dealt.groupBy(*by).cogroup(read.groupBy(*by)).applyInArrow(compare, f"{FOR}, id long, score long")
    ranked = Window.partitionBy("anchor_row", "positive").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that are not too close.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` marks the anchors. Components are multiplied by ``scale`` and
    rounded down, and a score is an inner product. A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    blocks = write_blocks(vectors, is_anchor, scale, block_rows)
    anchors = cut_lineage(anchor_searches(blocks, positives))
    found = best_partners(anchors, blocks, True, positives)
    windows = (found.select("anchor_row", F.col("rank").cast("long").alias("positive"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score")).where("positive_score >= 0")
               .join(anchors.select("anchor_row", "anchor_id", "label", "vector"), "anchor_row")
               .withColumn("least", F.expr(f"({least_percent} * positive_score + 99) div 100"))
               .withColumn("most", F.expr(f"{most_percent} * positive_score div 100")))
    searches = cut_lineage(windows.select(*(c.split()[0] for c in SEARCH.split(", "))))
    return best_partners(searches, blocks, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
