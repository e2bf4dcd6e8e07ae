"""Group near-duplicate documents by MinHash signatures made with darts.

A text is the set of its distinct five-word shingles, however often each occurs. Hashed
darts land in every element, each with a rank and a signature
coordinate; a coordinate keeps the dart of the lowest rank. Only darts below a rank
that suits the number of elements are thrown, and that rank is doubled until all coordinates
are filled, so a signature costs little more than reading the shingles.

Texts that share a band of coordinates meet. In each band they are first compared with a few
leading texts, by exact Jaccard similarity of their shingles, and verified links are joined
into classes. Where a band still holds several classes, all its texts of different classes are
compared, block by block inside tasks, so no similar pair that meets is left out. Equal texts
are one node, so any number of copies costs one comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import find_words, in_slices, mix, sequence_names
from eventide.plans.ordering import cut_lineage
from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
# Bytes of shingles in a block of texts that are compared with one another.
BLOCK_BYTES = 1 << 17


def shingles(words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text row and name of each distinct shingle; a text shorter than one is a single shingle."""
    names = sequence_names(words.name, length)
    whole = words.row[length - 1:] == words.row[:len(names)] if len(names) else np.zeros(0, bool)
    rows, names = words.row[:len(names)][whole], names[whole]
    sizes = np.diff(words.first)
    for row in np.flatnonzero((sizes > 0) & (sizes < length)).tolist():
        short = words.name[words.first[row]:words.first[row + 1]]
        rows, names = np.append(rows, row), np.append(names, sequence_names(short, len(short)))
    order = np.lexsort((names, rows))
    rows, names = rows[order], names[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (names[1:] != names[:-1])])[:len(rows)])
    return rows[new], names[new]


def signatures(rows: np.ndarray, names: np.ndarray, n: int, k: int) -> np.ndarray:
    """``k`` coordinates for each of ``n`` texts (all 0 for a text without elements)."""
    out = np.zeros((n, k), "u8")
    cells, owner = mix(names), rows
    total = np.bincount(owner, minlength=n)
    limit = k * (math.log(k) + 3) / np.maximum(total, 1)  # highest rank thrown, so about k ln k + 3k darts a text
    while len(cells):
        ranks, spots, ids = [], [], []
        cell, row, rank, dart = cells, owner, np.zeros(len(cells)), 0
        while len(cell):
            dart += 1
            draw = mix(cell ^ mix(np.uint64(dart) * np.ones(1, "u8")))
            rank = rank - np.log(((draw >> np.uint64(11)).astype("f8") + 1) / 2.0**53)
            low = rank < limit[row]
            cell, row, rank, draw = cell[low], row[low], rank[low], mix(draw[low])
            ranks.append(rank)
            spots.append(row * k + (draw % np.uint64(k)).astype("i8"))
            ids.append(draw | np.uint64(1))
        latest = np.argsort(-np.concatenate(ranks), kind="stable")  # the lowest rank is written last
        out.reshape(-1)[np.concatenate(spots)[latest]] = np.concatenate(ids)[latest]
        missing = (out == 0).any(axis=1) & (total > 0)
        limit = limit * 2
        again = missing[owner]
        cells, owner = cells[again], owner[again]
    return out


def mark_texts(docs: DataFrame, bands: int = BANDS, band_rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``node`` (a hash of the text's words; null for none), ``bands`` and ``shingles``."""
    ship_package(docs.sparkSession)
    salt = mix(np.arange(1, bands + 1).astype("u8"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words = find_words(batch.column("text"))
            rows, names = shingles(words)
            drawn = signatures(rows, names, batch.num_rows, bands * band_rows).reshape(-1, bands, band_rows)
            keys = np.broadcast_to(salt, drawn.shape[:2]).copy()
            for i in range(band_rows):
                keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + drawn[:, :, i])
            first = words.first
            node = [hash_text(words.name[a:b]) if b > a else None for a, b in zip(first.tolist(), first[1:].tolist())]
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).tolist()
            short = (names >> np.uint64(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(node, pa.int64()),
                 pa.array(list(keys.view("i8")), pa.list_(pa.int64())),
                 pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["doc_id", "node", "bands", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        mark, f"doc_id {id_type}, node long, bands array<long>, shingles binary")


def hash_text(names: np.ndarray) -> int:
    """A signed hash of a sequence of word names of any length."""
    placed = mix(names + np.arange(len(names)).astype("u8") * np.uint64(0x9E3779B97F4A7C15))
    return int(mix(np.array([placed.sum(dtype="u8")])).view("i8")[0])


def similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Keep pairs whose sets ``a_shingles`` and ``b_shingles`` reach a Jaccard similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                a, b = np.frombuffer(a.as_py(), "<u4"), np.frombuffer(b.as_py(), "<u4")
                common = len(np.intersect1d(a, b))
                keep.append(common >= similarity * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(check, "a long, b long")


def classes(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: each node ``a`` with the smallest node ``b`` it reaches.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. Neighbours are never collected.
    """
    edges, before = cut_lineage(links.select("a", "b").distinct()), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).where("a <> b").distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges
        before = state


def link_apart(sets: list[np.ndarray], group: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Similar pairs of different groups: as many as it takes to join all groups that such pairs connect."""
    size, group, links = np.array([len(x) for x in sets]), group.copy(), []
    sets = [np.unique(x) for x in sets]
    first = np.cumsum([0, *map(len, sets)])
    names, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), np.diff(first))
    order = np.argsort(names, kind="stable")
    low, high = (np.searchsorted(names[order], names, side) for side in ("left", "right"))
    many, owners = high - low, owner[order]
    # Texts that share most with the others come first: they join most groups, which then need no comparison.
    for i in np.argsort(-np.bincount(owner, many, len(sets)), kind="stable").tolist():
        if (group == group[i]).all():
            break
        n = many[first[i]:first[i + 1]]
        at = np.repeat(low[first[i]:first[i + 1]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        for j in np.flatnonzero((common >= similarity * (size[i] + size - common)) & (group != group[i])).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def compare_apart(met: DataFrame, sets: DataFrame, similarity: float, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links ``a``, ``b`` between texts that share a band but not a class.

    ``met`` has ``node``, ``band`` and ``root`` (the class so far), ``sets`` has ``node`` and ``shingles``. A band's texts
    are dealt into blocks and each pair of blocks is a group of its own; blocks of the band's
    largest class do not meet one another.
    """
    met = cut_lineage(met.join(sets.select("node", F.length("shingles").alias("bytes")), "node"))
    plan = (met.groupBy("band", "root").agg(F.sum("bytes").alias("bytes")).groupBy("band")
            .agg(F.count("*").alias("n"), F.sum("bytes").alias("all"), F.max(F.struct("bytes", "root")).alias("main"))
            .where("n > 1"))
    whole = F.col("all") <= block_bytes
    plan = plan.select("band", F.col("main.root").alias("main"),
                       F.when(whole, 0).otherwise(F.ceil(F.col("main.bytes") / block_bytes)).cast("int").alias("n_main"),
                       F.when(whole, 1).otherwise(F.ceil((F.col("all") - F.col("main.bytes")) / block_bytes)).cast("int").alias("n_rest"))
    spot, in_main = F.xxhash64("node"), (F.col("root") == F.col("main")) & (F.col("n_main") > 0)
    part = F.when(in_main, F.pmod(spot, F.greatest("n_main", F.lit(1)))).otherwise(F.col("n_main") + F.pmod(spot, "n_rest")).cast("int")
    last = F.col("n_main") + F.col("n_rest") - 1
    others = F.when(last == 0, F.array(F.lit(0))).otherwise(F.array_remove(
        F.sequence(F.when(in_main, F.col("n_main")).otherwise(0), last), F.col("part")))
    dealt = (met.join(plan, "band").withColumn("part", part).withColumn("other", F.explode(others))
             .select("node", "root", "band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        found = link_apart([np.frombuffer(x.as_py(), "<u4") for x in block.column("shingles")],
                           block.column("root").to_numpy(), similarity)
        pairs = nodes[np.array(found, "i8").reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.join(sets, "node").groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's ``doc_id`` and ``class_id``, the smallest id of its class.

    Two texts are linked when at least ``similarity`` of their distinct five-word
    shingles are shared.

    Odd input: a null or empty text is a class of its own; texts of fewer than five words
    match only equal ones; repeated rows are copies of each other; a null ``doc_id`` never names a class
    that has another id; other columns are ignored; an empty table gives an empty result.
    """
    marked = cut_lineage(mark_texts(docs))
    keys = (marked.where("node is not null").select("node", "bands").dropDuplicates(["node"])
            .select("node", F.explode("bands").alias("band")))
    shared = cut_lineage(keys.join(keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    # Leading texts of a band: the first in three orders, the same orders in every band, and the one that meets most texts.
    meets = shared.groupBy("node").agg(F.sum("n").alias("meets"))
    leaders = shared.join(meets, "node").groupBy("band").agg(F.array_distinct(F.array(
        F.min("node"), F.max("node"), F.min_by("node", F.xxhash64("node")),
        F.max_by("node", F.struct("meets", "node")))).alias("leaders"))
    pairs = (shared.join(leaders, "band").select(F.col("node").alias("a"), F.explode("leaders").alias("b"))
             .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs = cut_lineage(pairs)
    sets = marked.select("node", "shingles").join(meets, "node", "left_semi").dropDuplicates(["node"])
    links = similar(pairs.join(sets.toDF("a", "a_shingles"), "a").join(sets.toDF("b", "b_shingles"), "b")
                    .select("a", "b", "a_shingles", "b_shingles"), similarity)
    root = classes(links).toDF("node", "root")
    # Up to three texts have all been compared: two of them lead.
    met = shared.where("n > 3").join(root, "node", "left").select("node", "band", F.coalesce("root", "node").alias("root"))
    root = classes(root.union(compare_apart(met, sets, similarity)).toDF("a", "b")).toDF("node", "root")
    placed = (marked.select("doc_id", "node").join(root, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    names = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (placed.join(names, "root", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
