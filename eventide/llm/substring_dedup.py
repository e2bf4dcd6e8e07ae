"""Remove word windows that an earlier document already holds, found by recompression.

Two recompression rounds merge neighbouring symbols, starting from words: every
symbol falls into one of two classes by its name, and a symbol of the first class
merges with one of the second that follows it. Names are hashes of what they
stand for, so equal word sequences get the same symbols in every task, apart from
their edges. A second-round symbol spans at most four words and depends on at most
ten, so every window of thirteen words holds one that all its copies share.

The search then takes three passes over the documents, dealt once into blocks
of bounded size:

1. each block reports the names of its symbols (one per window); names that only
   one block knows need no further look across blocks;
2. for windows under shared names, blocks report full window names with the
   smallest document id they have; a window whose smallest id lies in another
   block is reported back;
3. each block marks the words of those windows, and of windows repeated within
   the block, and drops them.

A block reports a name once, so a passage held by a third of all documents costs no
more than any other. What meets in one task is a slice of the names, sized by
the corpus.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import find_words, in_slices, mix, sequence_names
from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

WINDOW = 13
BLOCK_BYTES = 8 << 20
LAST = np.iinfo("i8").max

REPORT = "slice long, block long, names binary, ids binary"
REPLY = "block long, names binary"


def symbol_names(name: np.ndarray) -> np.ndarray:
    """For each window of words, the name of one recompression symbol inside it.

    Equal windows get equal names, whatever surrounds them.
    """
    n = len(name)
    bounds, symbols = np.arange(n), name
    for level in (1, 2):
        second = (mix(symbols + np.uint64(level)) & np.uint64(1)).astype(bool)
        merged = np.zeros(len(symbols), bool)  # with the symbol before
        merged[1:] = second[1:] & ~second[:-1]
        kept = np.flatnonzero(~merged)
        joins = np.zeros(len(kept), bool)
        joins[:-1] = np.diff(kept) == 2
        if len(kept):
            joins[-1] = len(symbols) - kept[-1] == 2
        left = symbols[kept]
        right = symbols[np.minimum(kept + 1, len(symbols) - 1)]
        symbols = np.where(joins, mix(left * np.uint64(0xD6E8FEB86659FD93) + right), left)
        bounds = bounds[kept]
    # A symbol's name with the ten words it depends on, where it starts; elsewhere the largest value.
    around = np.full(n, np.iinfo("u8").max, "u8")
    full = bounds[(bounds >= 3) & (bounds + 7 <= n)]
    around[full] = sequence_names(name, WINDOW - 3)[full - 3]
    windows = max(0, n - WINDOW + 1)
    return np.minimum.reduce([around[k:k + windows] for k in range(3, 7)]) if windows else around[:0]


def _windows(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of a block: its symbol's name, its own name, its document's row and its first word."""
    parts, row, word = [], 0, 0
    for batch in in_slices(iter(block.combine_chunks().to_batches())):
        words = find_words(batch.column("text"))
        whole = words.row[WINDOW - 1:] == words.row[:len(words.row) - WINDOW + 1] if len(words.row) >= WINDOW else []
        at = np.flatnonzero(whole)
        parts.append((symbol_names(words.name)[at], sequence_names(words.name, WINDOW)[at], words.row[at] + row, at + word))
        row, word = row + batch.num_rows, word + len(words.row)
    if not parts:
        return tuple(np.empty(0, kind) for kind in ("u8", "u8", "i8", "i8"))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _ids(block: pa.Table) -> np.ndarray:
    """Document ids; a null id comes after all others."""
    return block.column("doc_id").fill_null(LAST).to_numpy()


def _least(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, each with its smallest id."""
    if not len(names):
        return names, ids
    order = np.lexsort((ids, names))
    names, ids = names[order], ids[order]
    first = np.concatenate([[True], names[1:] != names[:-1]])
    return names[first], ids[first]


def _among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each name is in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(names), bool)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def _received(replies: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(replies.column("names").to_pylist()), "u8"))


def _report(block: int, names: np.ndarray, ids: np.ndarray, slices: int) -> pa.Table:
    """Sorted names dealt by value into ``slices``."""
    edges = [(k << 64) // slices for k in range(1, slices)]
    cuts = [0, *np.searchsorted(names, np.array(edges, "u8")).tolist(), len(names)]
    parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.table({"slice": pa.array([k for k, _, _ in parts], pa.int64()),
                     "block": pa.array([block] * len(parts), pa.int64()),
                     "names": pa.array([names[a:b].tobytes() for _, a, b in parts], pa.binary()),
                     "ids": pa.array([ids[a:b].tobytes() for _, a, b in parts], pa.binary())})


def _reply(slice_: pa.Table) -> pa.Table:
    """Tell each block which of its names another block holds, under a smaller id if ids are given."""
    reported = slice_.column("names").to_pylist()
    names = np.frombuffer(b"".join(reported), "u8")
    ids = np.frombuffer(b"".join(slice_.column("ids").to_pylist()), "i8")
    source = np.repeat(np.arange(len(reported)), [len(x) // 8 for x in reported])
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    counts = np.diff(np.append(first, len(names)))
    if len(ids):
        ids = ids[order]
        told = ids > np.repeat(np.minimum.reduceat(ids, first), counts)
    else:
        told = np.repeat(counts > 1, counts)
    names, source = names[told], source[order][told]
    by_source = np.argsort(source, kind="stable")
    names, source = names[by_source], source[by_source]
    cuts = np.searchsorted(source, np.arange(len(reported) + 1))
    return pa.table({"block": slice_.column("block"),
                     "names": pa.array([names[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def drop_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop every word covered by a 13-word window that also starts in a document with a smaller id.

    Words are split at ASCII white space and compared unchanged. Returns per
    document ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words,
    joined by one space) and ``kept_sha256``.

    Odd input: a null text has no words; a null ``doc_id`` counts as larger than
    any other; rows that share an id never remove from each other; texts shorter than
    a window stay; other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    slices = size // (8 * block_bytes) + 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    by_block = dealt.groupBy("block")
    none = np.empty(0, "i8")

    def name_symbols(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return _report(key[0].as_py(), np.unique(_windows(block)[0]), none, slices)

    def name_windows(key: tuple[pa.Scalar, ...], block: pa.Table, replies: pa.Table) -> pa.Table:
        symbol, window, row, _ = _windows(block)
        shared = _among(symbol, _received(replies))
        return _report(key[0].as_py(), *_least(window[shared], _ids(block)[row[shared]]), slices)

    def drop(key: tuple[pa.Scalar, ...], block: pa.Table, replies: pa.Table) -> pa.Table:
        _, window, row, at = _windows(block)
        ids = _ids(block)
        names, least = _least(window, ids[row])
        repeated = _among(window, _received(replies)) | (least[np.searchsorted(names, window)] < ids[row])
        texts = [(x.as_py() or "").encode().split() for x in block.column("text")]
        first = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype("i8")
        change = np.zeros(first[-1] + WINDOW + 1, "i4")
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + WINDOW, -1)
        keep = (np.cumsum(change) == 0).tolist()
        kept = [list(compress(words, keep[a:a + len(words)])) for words, a in zip(texts, first.tolist())]
        joined = [b" ".join(x) for x in kept]
        return pa.table({
            "doc_id": block.column("doc_id"),
            "n_words": pa.array([len(x) for x in texts], pa.int64()),
            "n_removed": pa.array([len(x) - len(k) for x, k in zip(texts, kept)], pa.int64()),
            "kept_text": pa.array([x.decode() for x in joined], pa.string()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in joined], pa.string())})

    def reply(report: DataFrame) -> DataFrame:
        return report.groupBy("slice").applyInArrow(_reply, REPLY)

    shared_symbols = reply(by_block.applyInArrow(name_symbols, REPORT))
    repeated = reply(by_block.cogroup(shared_symbols.groupBy("block")).applyInArrow(name_windows, REPORT))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(repeated.groupBy("block")).applyInArrow(
        drop, f"doc_id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are gone."""
    return drop_repeats(read_table(spark, folder, "documents")).drop("kept_text")
