"""Find documents that hold benchmark items, also heavily edited or paraphrased.

Words are aligned with Smith-Waterman. A copy that scores high enough keeps a known number of the item's word pairs,
so at least one of all others and one more: it is enough to look for an item's rarest pairs, as counted over all documents.
Where one of them stands in a document, the passage around it is aligned with the item, as wide as the least score
allows. No copy is missed that a comparison of everything with everything would find.

The benchmark is read in blocks of bounded size; each block goes to all tasks and meets every document, so neither
texts nor hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import ALPHANUMERIC, LOWER, Words, find_words, in_slices, mix, sequence_names
from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

# Aligned words, less edits, per word of the item from which a document counts as contaminated.
LEAST_SCORE = 0.5
# Shorter items say too little to be recognised.
LEAST_WORDS = 4
# Characters of items that are sent to all tasks at a time, about.
BLOCK_CHARS = 8_000_000
# Seeds of one slice of text that are placed at a time, about: many items may share a stock phrase.
PLACED = 1_000_000
# Words of passages that are aligned at a time, about.
ALIGNED = 400_000


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each pair of rows: 1 for an equal word, -1 for a change or a gap.

    Rows of ``items`` end with 0, rows of ``passages`` with 1 where they are short.
    """
    width = passages.shape[1]
    place = np.arange(width, dtype="i4")
    row = np.zeros(passages.shape, "i4")
    best = np.zeros(len(items), "i4")
    for word in items.T:
        diagonal = np.zeros_like(row)
        diagonal[:, 1:] = row[:, :-1]
        diagonal += np.where(passages == word[:, None], 1, -1)
        row = np.maximum(np.maximum(diagonal, row - 1), 0)
        row = np.maximum.accumulate(row + place, axis=1) - place  # gaps along the passage
        np.maximum(best, row.max(axis=1), out=best)
    return best


def words_present(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """How many words of each item occur in its passage, which no alignment score exceeds."""
    own = mix(np.arange(1, len(items) + 1, dtype="u8"))[:, None]  # tells the rows apart
    return np.isin(items + own, passages + own).sum(axis=1)


class Block:
    """Words and word pairs of some benchmark items."""

    def __init__(self, ids: pa.Array, texts: list[str | None], least_score: float):
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, LOWER)
        self.ids, self.words, self.first = ids, words.name, words.first
        self.size = np.diff(words.first)
        self.least = np.ceil(least_score * self.size - 1e-9).astype("i8")
        # Edits that a copy may hold, and so words by which its ends may be shifted.
        self.edits = self.size - self.least
        # Items are aligned together with others of about their length; their passages start in steps.
        self.width = 1 << np.ceil(np.log2(np.maximum(self.size, 32))).astype("i8")
        self.step = self.width // 4
        self.pair, at = _pairs(words)
        self.item, self.place = words.row[at], at - words.first[words.row[at]]
        self._keep(self.size[self.item] >= LEAST_WORDS, np.argsort(self.pair, kind="stable"))

    def _keep(self, kept: np.ndarray, order: np.ndarray) -> None:
        order = order[kept[order]]
        self.pair, self.item, self.place = self.pair[order], self.item[order], self.place[order]

    def keep_rarest(self, count: np.ndarray) -> None:
        """Keep the rarest pairs of each item as seeds; ``count`` says how often each pair occurs.

        An alignment of m words with e edits keeps m - e - 1 of the item's pairs or more, which is at least ``least`` - 1.
        So of any ``size`` - ``least`` + 1 pairs it keeps one.
        """
        order = np.lexsort((self.pair, count, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        rare = np.zeros(len(item), bool)
        rare[order] = rank <= self.edits[item]
        self._keep(rare, np.arange(len(item)))

    def rows(self, item: np.ndarray) -> np.ndarray:
        """The words of some items of one width, a row each, filled up with 0."""
        place = self.first[item][:, None] + np.arange(self.size[item].max())
        return np.where(place < self.first[item + 1][:, None], self.words[np.minimum(place, len(self.words) - 1)], np.uint64(0))


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names of all pairs of neighbouring words, and the index of each one's first word."""
    at = np.flatnonzero(words.row[1:] == words.row[:-1])
    return sequence_names(words.name, 2)[at], at


def _count_pairs(docs: DataFrame, block: Block) -> np.ndarray:
    """How often each pair of the block occurs in all documents."""
    known, where = np.unique(block.pair, return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value
        total = np.zeros(len(names), "i8")
        for batch in in_slices(batches):
            pair, _ = _pairs(find_words(batch.column("text"), ALPHANUMERIC, LOWER))
            at = np.minimum(np.searchsorted(names, pair), len(names) - 1)
            total += np.bincount(at[names[at] == pair], minlength=len(names))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["at", "n"])

    total = np.zeros(len(known), "i8")
    if len(known):
        found = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return total[where]


def _leaks(words: Words, items: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, item and score of passages that hold an item."""
    pair, at = _pairs(words)
    low = np.searchsorted(items.pair, pair)
    hit = np.flatnonzero(items.pair[np.minimum(low, len(items.pair) - 1)] == pair) if len(items.pair) else np.empty(0, "i8")
    at, low, many = at[hit], low[hit], np.searchsorted(items.pair, pair[hit], side="right") - low[hit]
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(many) // PLACED)) + 1):
        n = many[part]
        seed = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        spot, item = np.repeat(at[part], n), items.item[seed]
        # Where each item would start, in steps: one alignment for all seeds of a passage.
        tries = np.unique(np.stack([items.width[item], words.row[spot], item, (spot - items.place[seed]) // items.step[item]]), axis=1)
        for same in np.split(tries, np.flatnonzero(np.diff(tries[0])) + 1, axis=1):
            if same.shape[1] == 0:
                continue
            width, step = int(same[0, 0]), int(items.step[same[2, 0]])
            length = step + width + 2 * int(items.edits[same[2]].max())
            rows = max(1, ALIGNED // length)
            for a in range(0, same.shape[1], rows):
                _, row, number, start = same[:, a:a + rows]
                place = (start * step - items.edits[number])[:, None] + np.arange(length)
                inside = (place >= words.first[row][:, None]) & (place < words.first[row + 1][:, None])
                passages = np.where(inside, words.name[np.clip(place, 0, len(words.name) - 1)], np.uint64(1))
                texts = items.rows(number)
                able = words_present(texts, passages) >= items.least[number]
                row, number = row[able], number[able]
                score = align(texts[able], passages[able])
                leaked = score >= items.least[number]
                yield row[leaked], number[leaked], score[leaked] / items.size[number[leaked]]


def _search(docs: DataFrame, block: Block, item_type: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in in_slices(batches):
            none = (np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0))
            found = [none, *_leaks(find_words(batch.column("text"), ALPHANUMERIC, LOWER), items)]
            row, item, score = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((-score, item, row))
            row, item, score = row[order], item[order], score[order]
            best = np.concatenate([[True], (row[1:] != row[:-1]) | (item[1:] != item[:-1])])[:len(row)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[best], pa.int64())), items.ids.take(pa.array(item[best], pa.int64())),
                 pa.array(score[best])], names=["doc_id", "item_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, item_id {item_type}, score double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document and benchmark item whose alignment score per item word reaches ``least_score``, with its best score.

    Words are compared without case and punctuation.

    Odd input: null or empty texts and items of fewer than four words match nothing; repeated rows
    give repeated results; equal items are reported under each id; an item with a null ``item_id`` is
    skipped; other columns are ignored; empty tables give an empty result.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = None
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id").toArrow()
        block = Block(part.column("item_id").combine_chunks(), part.column("text").to_pylist(), least_score)
        block.keep_rarest(_count_pairs(docs, block))
        leaks = _search(docs, block, item_type)
        found = leaks if found is None else found.union(leaks)
    return found


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
