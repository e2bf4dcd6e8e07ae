"""Pack tokenised documents into fixed windows by best-fit decreasing.

Documents are tokenised, closed with an end id and cut: full windows first,
then one rest shorter than a window. Only piece lengths decide the packing, so
token ids never take part in it. Pieces are dealt into shards by a hash, and
each shard is packed on its own: longest piece first, each into the open window
with the least room that still takes it, found by a segment tree indexed by
remaining room.

Odd input: a null text counts as empty and gives one piece holding the end id;
repeated rows are packed once per row; a null ``doc_id`` is kept as null; other
columns are ignored; an empty table gives no pieces. Texts of any length work,
since a document is cut before it is packed.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import in_slices
from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

WINDOW = 1024
DOCS_PER_SHARD = 10_000

# How byte_bpe_50k splits text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# A space before white space or at the end, or a special token.
NEEDS_WHOLE = "|".join([r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)", *map(re.escape, SPECIAL)])


class Encoder:
    """Token ids of many texts at once.

    ``ranks`` is the content of a rank file (base64 token and rank per line).
    No token crosses a space between two non-space characters, so such spaces
    cut a text into words. Each distinct word is encoded once and its ids are put
    wherever it stands; a text with other spaces or a special token is encoded whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)
        self._starts_word = np.zeros(1 + max(*table.values(), *SPECIAL.values()), bool)
        self._starts_word[[rank for token, rank in table.items() if token.startswith(b" ")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text closed with ``end_id``, and how many ids each text has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, NEEDS_WHOLE)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = parts.offsets.to_numpy()  # the first word of each text, and the end
        # A text's first word has no space before it; all others do.
        spaced = np.ones(first[-1], bool)
        spaced[first[:-1]] = False
        words = parts.values.filter(pa.array(spaced)).dictionary_encode()
        heads = pc.if_else(whole, texts, parts.values.take(pa.array(first[:-1])))

        known = self._ids("".join(f" {word}" for word in words.dictionary.to_pylist()))
        others = [*map(self._ids, heads.to_pylist()), np.array([end_id], "<u4")]
        begins = np.concatenate([np.flatnonzero(self._starts_word[known]),
                                 len(known) + np.cumsum([0, *map(len, others)])])
        which = np.empty(first[-1], "i8")
        which[spaced] = words.indices.to_numpy()
        which[first[:-1]] = len(words.dictionary) + np.arange(len(texts))
        which = np.insert(which, first[1:], len(begins) - 2)

        length = np.diff(begins)[which]
        ends = np.cumsum(length)
        ids = np.concatenate([known, *others])[np.repeat(begins[which] - ends + length, length) + np.arange(ends[-1])]
        return ids, np.diff(ends[first[1:] + np.arange(len(texts))], prepend=0)


def cut_batches(batches: Iterator[pa.RecordBatch], encode: Encoder, window: int, end_id: int,
                with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of documents, a few megabytes of text at a time, so that memory does not grow with a batch."""
    for batch in in_slices(batches):
        ids, tokens = encode(batch.column("text"), end_id)
        pieces = -(-tokens // window)
        row = np.repeat(np.arange(len(tokens)), pieces)
        start = window * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(tokens[row] - start, window)
        cuts = np.concatenate([[0], np.cumsum(length)])
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
        columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                   pa.array(crc, pa.int64()), pa.array(tokens[row])]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view("<i4"))))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names=names)


def token_pieces(docs: DataFrame, ranks_path: str, window: int = WINDOW, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Cut each document's ids into full windows and one rest.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids_crc32``, the document's ``doc_tokens``, and the
    ``ids`` themselves if asked for.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())  # a vocabulary file: about 1 MB, whatever the corpus
    schema = docs.select("doc_id").schema.simpleString()[7:-1].replace("doc_id:", "doc_id ", 1)
    schema += ", start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_batches(batches, Encoder(ranks.value), window, end_id, with_ids)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the window and the offset in it for each length (1 to ``window``)."""
    leaves = 1 << window.bit_length()
    open_at: list[list[int]] = [[] for _ in range(leaves)]  # open windows by remaining room
    tree = [False] * (2 * leaves)  # whether any window below a node is open

    def mark(room: int, there: bool) -> None:
        node = leaves + room
        tree[node] = there
        while node > 1:
            node //= 2
            now = tree[2 * node] or tree[2 * node + 1]
            if tree[node] == now:
                return
            tree[node] = now

    def tightest(length: int) -> int | None:
        """The least remaining room of at least ``length``."""
        node = leaves + length
        if tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node //= 2
        return None

    home, offset, n = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8"), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room is None:
            room, into, n = window, n, n + 1
        else:
            into = open_at[room].pop()
            if not open_at[room]:
                mark(room, False)
        home[i], offset[i] = into, window - room
        left = room - length
        if left:
            open_at[left].append(into)
            if len(open_at[left]) == 1:
                mark(left, True)
    return home, offset


def pack(docs: DataFrame, ranks_path: str, window: int = WINDOW, end_id: int = 0, with_ids: bool = False,
         docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """Assign every piece of every document to a sequence of at most ``window`` tokens.

    Adds ``sequence_id`` and ``offset`` (of the piece in its sequence) to the
    columns of :func:`token_pieces`. A shard holds the pieces of about
    ``docs_per_shard`` documents, so its size does not grow with the corpus.
    """
    pieces = token_pieces(docs, ranks_path, window, end_id, with_ids)
    shards = -(-docs.count() // docs_per_shard) or 1

    def assign(shard: pa.Table) -> pa.Table:
        home, offset = best_fit(shard.column("length").to_numpy(), window)
        number = shard.column("shard").to_numpy()
        return (shard.drop_columns(["shard"]).append_column("sequence_id", pa.array((number << 32) + home))
                .append_column("offset", pa.array(offset)))

    out = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(assign, f"{out}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of 1,024 tokens of the 50k byte-level vocabulary."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, folder, "documents"), ranks)
