"""The prefix tree of conversations: which of them start alike, and what sharing their starts saves.

A conversation is a sequence of turns. Every distinct start of one is a node; conversations that start with it
are its members. Turns are reduced to digests, and every start is named by a digest chained over its
turns, so equal starts have equal names in every task.

Each task inserts its conversations in batches into a z-fast trie: a node of the compacted trie stands for a
run of turns without a fork and is kept in a hash table under the start at its handle, the depth in the
run that the highest power of two divides. A conversation finds the node where it leaves the trie by a binary search
over those depths. Edges are then expanded, so a batch sends one row per distinct start however
many conversations share it, and equal starts of different batches are merged by their names.

Odd input: turns are ordered by position (null first) and, where positions are equal, by digest, so repeated rows and
ties have a fixed order; a null role or text counts as empty; a conversation whose only row has all of
position, role and text null has no turns and ends at the root; rows without a ``conv_id`` are left out; an empty table
has no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventide.llm.quality import words_of
from eventide.plans.ordering import cut_lineage
from eventide.plans.shipping import ship_package

ROOT = b"\0" * 16
# Turns that one task inserts before it sends the nodes of its trie.
BATCH_TURNS = 200_000
# Conversation ids written into one string before they are hashed.
IDS_PER_CHUNK = 4096


def fattest(low: int, high: int) -> int:
    """The number in (``low``, ``high``] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A run of starts without a fork: those of ``path`` at depths ``top`` + 1 to ``end``."""

    __slots__ = ("path", "words", "top", "end", "parent", "ending", "least")

    def __init__(self, path, words, top, end, parent):
        self.path, self.words, self.top, self.end, self.parent = path, words, top, end, parent
        self.ending, self.least = 0, None  # conversations that end at ``end``, and the smallest id among them


class ZFastTrie:
    """A compacted trie over conversations, each given as the names of its starts from the root on."""

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0, None)
        self.by_handle: dict[bytes, Node] = {}
        self.by_first: dict[bytes, Node] = {}  # under the first start of the run: how a node finds a child
        self.nodes = [self.root]

    def _keep(self, node: Node) -> None:
        self.by_handle[node.path[fattest(node.top, node.end)]] = node

    def exit_node(self, path: list[bytes]) -> tuple[Node, int]:
        """The node where ``path`` leaves the trie, and how many turns it shares with the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.by_handle.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(path) and found.path[found.end] == path[found.end]:
                node, low = found, found.end
            else:
                return found, self._shared(found, path, depth)
        while node.end + 1 < len(path) and (below := self.by_first.get(path[node.end + 1])) is not None:
            shared = self._shared(below, path, below.top + 1)
            if shared < below.end:
                return below, shared
            node = below
        return node, node.end

    @staticmethod
    def _shared(node: Node, path: list[bytes], low: int) -> int:
        """The last depth of the node's run at which ``path`` agrees, at least ``low``."""
        high = min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        return low

    def insert(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        node, shared = self.exit_node(path)
        if shared < node.end:  # the run forks, or a conversation ends inside it
            upper = Node(node.path, node.words, node.top, shared, node.parent)
            node.top, node.parent = shared, upper
            self.by_first[upper.path[upper.top + 1]] = upper
            self.by_first[node.path[shared + 1]] = node
            self._keep(upper)
            self._keep(node)
            self.nodes.append(upper)
            node = upper
        if shared < len(path) - 1:
            node = Node(path, words, shared, len(path) - 1, node)
            self.by_first[path[shared + 1]] = node
            self._keep(node)
            self.nodes.append(node)
        node.ending += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)

    def expanded(self) -> Iterator[tuple]:
        """A row per start: name, parent's name, depth, words of its last turn, smallest id, members, member words.

        Member words are those that all members hold from this turn on.
        """
        totals = {id(n): [n.ending, n.least, 0] for n in self.nodes}
        for node in sorted(self.nodes, key=lambda n: -n.end):
            members, least, words = totals.pop(id(node))
            for depth in range(node.end, node.top, -1):
                words += members * node.words[depth]
                yield node.path[depth], node.path[depth - 1] if depth else None, depth, node.words[depth], least, members, words
            if node.parent is not None:
                above = totals[id(node.parent)]
                above[0] += members
                above[1] = least if above[1] is None else min(above[1], least)
                above[2] += words


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: the names of its starts (``path``) and the words of each turn (``words``)."""
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    no_turn = F.col("position").isNull() & F.col("role").isNull() & F.col("text").isNull()
    # The length of the role keeps ("a", "bc") and ("ab", "c") apart.
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    turn = F.struct("position", digest.alias("digest"), F.size(words_of(text)).cast("long").alias("words"))
    gathered = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.when(~no_turn, turn))).alias("turns"))
                .select("conv_id", F.col("turns.digest").alias("digest"), F.col("turns.words").alias("words")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digest").to_pylist():
                path = [ROOT]
                for digest in digests:
                    path.append(hashlib.md5(path[-1] + digest).digest())
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())),
                                              pa.array([[0, *w] for w in batch.column("words").to_pylist()], pa.list_(pa.int64()))],
                                             names=["conv_id", "path", "words"])

    return gathered.mapInArrow(chain, "conv_id long, path array<binary>, words array<long>")


NODE = pa.schema([("name", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in (
    "depth", "words", "conv_id", "n_convs", "member_words")]])


def batch_nodes(paths: DataFrame, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """The nodes of one trie per batch of conversations; equal starts of different batches are still apart."""

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, turns = ZFastTrie(), 0

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*trie.expanded()), NODE)], schema=NODE)

        for batch in batches:
            for conv_id, path, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words"))):
                trie.insert(conv_id, path, words)
                turns += len(path)
                if turns >= batch_turns:
                    yield sent()
                    trie, turns = ZFastTrie(), 0
        if turns:
            yield sent()

    return paths.mapInArrow(insert, from_arrow_schema(NODE))


def ends_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each start, ascending and joined by commas.

    Ids are joined in ranges first and then hashed in order, so no task holds all ids of a start.
    """
    ends = paths.select(F.element_at("path", -1).alias("name"), "conv_id", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"))
    chunks = ends.groupBy("name", "chunk").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            names, hashes = [], []
            for this, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if this != name:
                    if name is not None:
                        names.append(name)
                        hashes.append(state.hexdigest())
                    name, state = this, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes, pa.string())], names=["name", "ends_sha256"])
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], names=["name", "ends_sha256"])

    ordered = chunks.repartition("name").sortWithinPartitions("name", "chunk").select("name", "ids")
    return ordered.mapInArrow(digest, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (conv_id, position, role, text).

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes below or at the node), ``saved_tokens`` (words that need not be read again if members share
    their turns from this one on) and ``ends_sha256`` (see :func:`ends_digests`).

    A node's smallest member also is that of one child at most, and so on down to where that conversation ends. So
    each conversation owns one run of nodes, and sums over distinct nodes below a node are
    sums over the owners among its members.
    """
    paths = cut_lineage(conversation_paths(turns))
    nodes = cut_lineage(batch_nodes(paths, batch_turns).groupBy("name").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("member_words").alias("member_words")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))

    owners = counted.groupBy("conv_id").agg(F.min("depth").alias("_from"), F.max((F.col("n_children") == 0).cast("long")).alias("_leaf"))
    # What each owner adds to the nodes on its path: the words of the nodes it owns from there on, and its leaf.
    owned = (paths.join(owners, "conv_id")
             .select("conv_id", "_from", "_leaf", F.posexplode(F.arrays_zip("path", "words")).alias("depth", "at")))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    mine = F.when(F.col("depth") >= F.col("_from"), F.col("at.words")).otherwise(0)
    added = owned.select(F.col("at.path").alias("name"), "_leaf", F.sum(mine).over(below).alias("_words"))
    sums = added.groupBy("name").agg(F.sum("_leaf").alias("n_leaves"), F.sum("_words").alias("_once"))

    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(sums, "name").join(ends_digests(paths), "name", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("member_words") - F.col("_once")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
