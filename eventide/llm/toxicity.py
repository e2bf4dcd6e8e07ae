"""Score texts for toxicity by how two zstandard dictionaries compress them.

One dictionary is trained on ordinary text, without words that mostly toxic text uses. The other one also holds what sets toxic text apart, trained on toxic
passages from which ordinary words are left out. Each window of a few words is compressed with both, and the bytes
that the second one saves are its gain. A text is described by how many of its windows reach which gain,
and a logistic regression on a second part of the labelled documents calibrates that description to a
probability.

Labels come from a bounded sample of labelled documents. Texts stay in Spark; the driver gets a bounded number of short
passages to train the dictionaries on, and the descriptions of the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.ordering import cut_lineage
from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

# Labelled documents of each class that are learned from, about, and passages that each dictionary is trained on, at most.
SAMPLE, PASSAGES = 8_000, 30_000
# Words per window.
WINDOW = 4
# A word sets toxic text apart if its documents would be so toxic by chance less than once in e ** MARGIN vocabularies.
MARGIN = 2
DICTIONARY_BYTES = 64_000
# Characters that separate words, besides the space.
BREAKS = "\n\t\r\f\v.,;:!?\"'()*#$%&|<>"
GAINS = np.array([1, 2, 3, 4, 5, 6, 8, 10])
SIZE = len(GAINS) + 2


@dataclass
class Model:
    """Dictionary contents and the calibration's weights."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def trained(passages: list[bytes], most: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary that zstandard trains on ``passages``, or the passages themselves where they are too few for it."""
    import zstandard as z

    try:
        return z.train_dictionary(most, passages, k=64, d=6, split_point=1.0).as_bytes()
    except z.ZstdError:
        return b" ".join(passages)[-most:]


class Describer:
    """Counts a text's windows by the bytes that the toxic dictionary saves."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        import zstandard as z

        settings = z.ZstdCompressionParameters(
            format=z.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
            strategy=z.STRATEGY_DFAST, window_log=18, hash_log=17, chain_log=17, min_match=5)

        def compressor(content: bytes):
            return z.ZstdCompressor(compression_params=settings,
                                    dict_data=z.ZstdCompressionDict(content, dict_type=z.DICT_TYPE_RAWCONTENT)).compress

        # What is near the end is cheap to refer to. A filler in place of the toxic part keeps all other distances equal.
        self._plain, self._both = compressor(ordinary + b"\0" * (len(toxic) + 2)), compressor(ordinary + b" " + toxic + b" ")
        self._separate = bytes.maketrans(BREAKS.encode(), b" " * len(BREAKS))

    def __call__(self, text: str) -> np.ndarray:
        words = text.lower().encode().translate(self._separate).split()
        windows = [b" " + b" ".join(words[k:k + WINDOW]) + b" " for k in range(0, len(words), WINDOW)]
        plain, both = self._plain, self._both
        gains = np.array([len(plain(w)) - len(both(w)) for w in windows], "i8")
        return np.concatenate([np.log1p((gains[:, None] >= GAINS).sum(0)), [np.log1p(len(windows)) / 8, 1.0]])


def describe(docs: DataFrame, ordinary: bytes, toxic: bytes) -> DataFrame:
    """``label`` and ``description`` of labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = Describer(ordinary, toxic)
        for batch in batches:
            found = [describer(x.as_py() or "") for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], names=["label", "description"])

    return docs.select("label", "text").mapInArrow(run, "label int, description array<double>")


def without_copies(texts: DataFrame) -> DataFrame:
    """One text of those that share the least hash of their word triples, as near copies mostly do.

    A toxic text that was copied often would make all of its words look toxic.
    """
    triples = F.transform("words", lambda w, k: F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2)))
    return texts.groupBy("label", F.array_min(triples).alias("least")).agg(F.min("words").alias("words")).drop("least")


def telling_words(texts: DataFrame) -> list[str]:
    """Words whose documents are toxic far more often than others, the most telling ones last.

    ``texts`` has ``label`` and ``words``. For a word in n documents, a share q of them toxic, n times the divergence of q from the share of
    all documents bounds the logarithm of the odds that chance did it. So a few quotations or wrong labels do not hide a word.
    """
    counts = cut_lineage(texts.select("label", F.explode(F.array_distinct("words")).alias("word")).where("octet_length(word) between 1 and 40")
                         .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    toxic, n = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < n:
        return []
    share, q = toxic / n, F.col("toxic") / F.col("n")
    rest = F.when(q < 1, (1 - q) * F.log((1 - q) / (1 - share))).otherwise(0.0)
    surprise = F.when(q > share, F.col("n") * (q * F.log(q / share) + rest))
    found = counts.withColumn("surprise", surprise).where(F.col("surprise") >= math.log(counts.count()) + MARGIN)
    return [r["word"] for r in found.orderBy(F.desc("surprise"), "word").limit(DICTIONARY_BYTES // 8).collect()][::-1]


def passages(texts: DataFrame, most: int = PASSAGES) -> list[bytes]:
    """At most ``most`` windows of the ``words`` of each text, the same ones every time."""
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.size("words"), F.lit(WINDOW)))
    windows = texts.select(F.explode(F.transform(starts, lambda k: F.array_join(F.slice("words", k, WINDOW), " "))).alias("window"))
    hashed = windows.withColumn("place", F.xxhash64("window"))
    return [b" %s " % r["window"].encode() for r in hashed.orderBy("place", "window").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from documents labelled in ``labels`` (``doc_id``, ``toxic``), about ``sample`` of each class.

    Even hashes of the ids feed the dictionaries, odd ones the calibration.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.when(F.col("label") == 1, min(1.0, sample / max(1, sizes.get(1, 0)))).otherwise(min(1.0, sample / max(1, sizes.get(0, 0))))
    chosen = known.where(place < share * 1_000_000).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "part", "text")  # at most about 2 * sample ids
    words = F.array_remove(F.split(F.translate(F.lower("text"), BREAKS, " " * len(BREAKS)), " "), "")
    first = cut_lineage(without_copies(picked.where("part = 0 and text is not null").select("label", words.alias("words"))))
    telling = telling_words(first)
    # Each word goes to one side, so that quotations do not teach the ordinary dictionary what is toxic.
    toxic = first.where("label = 1").select(F.filter("words", lambda w: w.isin(telling)).alias("words"))
    ordinary = first.where("label = 0").select(F.filter("words", lambda w: ~w.isin(telling)).alias("words"))
    marked = trained(passages(toxic)) if telling else b""
    # The trainer may leave a rare word out.
    missing = [w.encode() for w in telling if b" %s " % w.encode() not in marked]
    contents = trained(passages(ordinary)).rjust(64), b" ".join([marked, *missing])
    rows = describe(picked.where("part = 1"), *contents).collect()
    return Model(*contents, fit(np.array([r["description"] for r in rows]).reshape(len(rows), -1), np.array([r["label"] for r in rows], "f8")))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    if not len(y):
        return np.append(np.zeros(SIZE - 1), -3.0)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.5 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights)), slope)
    return weights


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from 0.5) of each whole text.

    Odd input: a null text counts as empty and gets the low score of a text without toxic words;
    repeated rows get equal scores; a null ``doc_id`` is kept; other columns are
    ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = Describer(model.ordinary, model.toxic)
        for batch in batches:
            z = np.array([describer(x.as_py() or "") @ model.weights for x in batch.column("text")], "f8")
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype("i4"))],
                                             names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id's text, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
