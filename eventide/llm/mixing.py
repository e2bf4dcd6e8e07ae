"""Mix sources to target weights: exact quotas, split down a tree of output shards.

The documents of each source are put in a random order and their words are cut into blocks. A
source's quota is the number of its blocks in the mix, counting repeats. The quotas of the whole
mix are split in half again and again, each half getting a random draw without replacement
(multivariate hypergeometric), until every output shard knows how many blocks it takes from each
source and where in the source's order they start. No block is looked at until then: each
shard's draws are disjoint by construction, so the blocks find their shards with one equi-join and
are shuffled inside them.

All of it runs as DataFrame functions. What one row has to hold is a few numbers per source.

Odd input: a null source is a source of its own; null and empty texts have no words and are never
taken; repeated rows are taken separately; other columns are ignored; without any words
the mix is empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.quality import SPACE, words_of
from eventide.plans.ordering import cut_lineage, join_small
from eventide.sources.feed import read_table

SEED = 20240304
# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
# Words of the mix per word of input, and the most copies of any source.
SHARE, MOST_COPIES = 1.5, 2
BLOCK_WORDS = 1024
# A small source gets smaller blocks, so that its quota can still be met closely.
LEAST_BLOCKS = 256
SHARD_BLOCKS = 1024
# Documents whose places in their source's order are found in one group.
DOCS_PER_BUCKET = 2000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``number`` (place in code point order, null last) and ``target`` to (source, source_size).

    ``share`` times all words are dealt out by weight. A target stops at ``most_copies`` times
    the source's size, and what it leaves goes to the others by weight. In order of the level
    at which sources fill up, the level reached if all earlier ones are full rises up to the first
    source that does not fill up and falls after it, so its maximum is the common level.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    most = F.col("source_size") * F.lit(float(most_copies))
    numbered = (sizes.withColumn("number", number)
                .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)))
                .withColumn("_most", most))
    fills = Window.orderBy(F.col("_most") / F.col("weight"), "number")
    earlier, onwards = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    levels = numbered.withColumn("_level", left / F.sum("weight").over(onwards))
    target = F.least(F.col("_most"), F.col("weight") * F.max("_level").over(everything))
    return levels.withColumn("target", target).drop("_most", "_level", "weight")


def with_quotas(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add each source's words per block, number of ``blocks``, and ``quota`` of blocks in the mix."""
    size, target = F.col("source_size"), F.col("target")
    per_block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(size / LEAST_BLOCKS))).cast("long")
    copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    rest = F.round((target - copies * size) / F.col("block_words"))
    return (sources.withColumn("block_words", per_block)
            .withColumn("blocks", F.ceil(size / F.col("block_words")).cast("long"))
            .withColumn("quota", (copies * F.col("blocks") + F.least(rest, F.col("blocks"))).cast("long")))


def _sum(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda s, c: s + c)


def _coin_flips(counts: str, *key: Column) -> Column:
    """For each count, how many of so many fair coins fall heads; one hash flips 64 of them."""
    every = F.lit(-1).cast("long")

    def heads(n: Column, source: Column) -> Column:
        rest = F.bitwise_not(F.call_function("shiftleft", every, (n % 64).cast("int")))
        return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n / 64)), F.lit(0).cast("long"), lambda total, k: (
            total + F.bit_count(F.xxhash64(*key, source, k).bitwiseAND(F.when(k < F.floor(n / 64), every).otherwise(rest)))))

    return F.transform(counts, heads)


def _draw(pool: str, draws: Column, *key: Column) -> Column:
    """``pool`` (a count per source) after taking ``draws`` items at random, one at a time."""
    def holder(counts: Column, at: Column) -> Column:
        """The source that holds item number ``at``."""
        start = F.struct(at.alias("at"), F.lit(0).alias("source"))
        # Past the holder, ``at`` is null and the source stays.
        return F.aggregate(counts, start, lambda s, c: F.struct(
            F.when(s["at"] >= c, s["at"] - c).alias("at"),
            F.when(s["at"] >= c, s["source"] + 1).otherwise(s["source"]).alias("source")))["source"]

    def take(counts: Column, k: Column) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, c: s + c)
        at = F.pmod(F.xxhash64(*key, k), total)
        # An array of one value names it, so that it is computed once and not for every source.
        return F.get(F.transform(F.array(holder(counts, at)), lambda source: F.transform(
            counts, lambda c, j: c - (j == source).cast("long"))), 0)

    steps = F.when(draws > 0, F.sequence(F.lit(1).cast("long"), draws)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.col(pool), take)


def shard_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """Split one row of quotas into 2 ** ``levels`` shards: ``shard``, ``first`` and ``count``.

    ``quotas`` has ``count``, an array with a number of blocks for each source. Each node of the tree gives half of its
    blocks to its left child: every block flips a coin, and then as many random blocks change sides as
    the halves are off, which makes all halves of this size equally likely. ``first`` says
    where a shard's blocks start in each source's order.
    """
    minus = lambda a, b: F.zip_with(a, b, lambda x, y: x - y)
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"),
                          F.transform("count", lambda c: F.lit(0).cast("long")).alias("first"), "count")
    for level in range(levels):
        key = (F.lit(seed), F.lit(level), F.col("shard"))
        flipped = nodes.withColumn("heads", _coin_flips("count", *key))
        off = flipped.withColumn("off", F.floor(_sum("count") / 2) - _sum("heads"))
        pools = off.withColumn("pool", F.when(F.col("off") > 0, minus("count", "heads")).otherwise(F.col("heads")))
        drawn = pools.withColumn("pool", _draw("pool", F.abs("off"), *key))
        halves = drawn.withColumn("left", F.when(F.col("off") > 0, minus("count", "pool")).otherwise(F.col("pool")))
        left = F.struct((2 * F.col("shard")).alias("shard"), F.col("first"), F.col("left").alias("count"))
        right = F.struct((2 * F.col("shard") + 1).alias("shard"),
                         F.zip_with("first", "left", lambda a, b: a + b).alias("first"),
                         minus("count", "left").alias("count"))
        nodes = halves.select(F.explode(F.array(left, right)).alias("half")).select("half.*")
        if level % 6 == 5:
            nodes = nodes.repartition("shard")
    return nodes


def sized_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each document's ``size`` in words, a random ``_place`` to order by, and a number of its ``_row``."""
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"), place.alias("_place"))
    return cut_lineage(sized.withColumn("_row", F.monotonically_increasing_id()))


def _in_source_order(sized: DataFrame, docs_per_bucket: int) -> DataFrame:
    """Add ``start``: the words of the source's documents that come earlier in its random order.

    The order is cut into buckets of few documents, so that a source may hold any share of them.
    """
    buckets = -(-sized.count() // docs_per_bucket) or 1
    dealt = sized.withColumn("_bucket", F.pmod("_place", F.lit(buckets)))
    before = Window.partitionBy("number").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("number", "_bucket").agg(F.sum("size").alias("_words"))
    starts = totals.select("number", "_bucket", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("number", "_bucket").orderBy("_place", "_row")
    running = F.sum("size").over(inside) - F.col("size")
    return (dealt.withColumn("_inside", running).join(starts, ["number", "_bucket"])
            .withColumn("start", F.col("_before") + F.col("_inside")).drop("_bucket", "_inside", "_before"))


def dealt_pieces(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most_copies: int = MOST_COPIES, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                 docs_per_bucket: int = DOCS_PER_BUCKET, seed: int = SEED) -> DataFrame:
    """Every piece of every document with the shard that takes it, or a null ``shard`` where none does.

    A piece lies in one document and one block: ``first_word`` and ``words`` say which part of
    the document it is. A piece that is taken twice has two rows. A document without words
    has one row with null ``words``.
    """
    sized = sized_documents(docs, seed)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cut_lineage(with_quotas(source_targets(sizes, weights, share, most_copies), block_words))
    by_number = F.sort_array(F.collect_list(F.struct("number", "quota", "blocks")))
    quotas = sources.agg(by_number.alias("s")).select(F.col("s.quota").alias("count"), F.col("s.blocks").alias("blocks"))
    total = sources.agg(F.sum("quota")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total) / shard_blocks)))

    shards = shard_quotas(quotas, levels, seed).repartition("shard")
    parts = shards.select("shard", F.posexplode(F.arrays_zip("first", "count")).alias("number", "part")).where("part.count > 0")
    last = F.col("part.first") + F.col("part.count") - 1
    tickets = parts.select("shard", "number", F.explode(F.sequence("part.first", last)).alias("ticket"))
    blocks = join_small(tickets, sources.select("number", "blocks"), "number", "inner")
    # Blocks are numbered in the source's random order; after its last block, a source starts again.
    blocks = blocks.select("shard", "number", (F.col("ticket") % F.col("blocks")).alias("block"), "ticket")

    named = sources.select(F.col("source").alias("_source"), "number", "source_size", "target", "block_words")
    mine = join_small(sized, named, F.col("source").eqNullSafe(F.col("_source")), "inner").drop("_source")
    placed = _in_source_order(mine, docs_per_bucket)
    first, end, width = F.col("start"), F.col("start") + F.col("size"), F.col("block_words")
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(first / width), F.floor((end - 1) / width)))
    pieces = placed.withColumn("block", F.explode_outer(touched))
    begin = F.greatest(first, F.col("block") * width)
    pieces = (pieces.withColumn("first_word", begin - first)
              .withColumn("words", F.least(end, (F.col("block") + 1) * width) - begin)
              .drop("block_words"))
    return pieces.join(blocks, ["number", "block"], "left")


def mix(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """The mix: which part of which document stands where in which shard.

    Returns ``shard``, ``position`` (from 0), ``doc_id``, ``source``, ``first_word`` and ``words``. Blocks are in
    random order within a shard. ``settings`` are those of :func:`dealt_pieces`.
    """
    taken = dealt_pieces(docs, seed=seed, **settings).where(F.col("shard").isNotNull())
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "number", "ticket"), "number", "ticket", "start")
    return taken.select("shard", (F.row_number().over(shuffled) - 1).alias("position"), "doc_id", "source", "first_word",
                        "words", "_place")


def with_texts(mixed: DataFrame, docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the ``text`` of each piece of :func:`mix`: whole words with the white space around them.

    The pieces of a document, put together in order, give its text.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("_place")
    texts = docs.select(place, F.col("text").alias("_text")).dropDuplicates(["_place"])
    space = "[\\x20\\x09-\\x0D]"
    # White space before the first word is an element of its own, which goes with the first piece.
    words = F.split("_text", f"(?<={space})(?!{space})")
    lead = F.col("_text").rlike(f"^{space}").cast("long")
    begin = F.when(F.col("first_word") == 0, 1).otherwise(F.col("first_word") + lead + 1)
    length = F.when(F.col("first_word") == 0, F.col("words") + lead).otherwise(F.col("words"))
    part = F.array_join(F.slice(words, begin.cast("int"), length.cast("int")), "")
    return mixed.join(texts, "_place").withColumn("text", part).drop("_place", "_text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of the documents table takes, repeats counted."""
    pieces = dealt_pieces(read_table(spark, folder, "documents"))
    words = F.sum(F.when(F.col("shard").isNotNull(), F.col("words")))
    return (pieces.groupBy("_row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.coalesce(words, F.lit(0)).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
