"""Find personal data by weak supervision.

Strict patterns report e-mail addresses, IP addresses, card and phone numbers. Looser
ones propose further spans, on which labellers vote: patterns, gazetteers and the
words around. Expectation-maximisation over the counted votes estimates how reliable
each labeller is, without any labelled text, and its posteriors train a logistic span
classifier that decides on the looser spans.

Votes are counted in Spark. What reaches the driver is a count per combination of kind, votes
and shape, whose number does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

KINDS = ["email", "ip", "card", "phone"]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so each run is tried once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser forms of the four kinds.
LOOSE = [
    re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?: ?(?:\(at\)|\[at\]|@) ?)[\w-]{1,63}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]{1,63})+"),
    re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])"),
    re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![0-9])"),
    re.compile(r"(?<![0-9+(])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ ./-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])"),
]
MAYBE = re.compile(r"[0-9@]|[(\[]at[)\]]")

# Common endings of mail domains, first digits of card issuers, and openings of area codes in use.
DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "nl", "uk", "eu", "ch", "at", "us", "ca"}
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
# Words near a span that speak for its kind, and words that speak for some other number.
CUES = [
    {"mail", "email", "e-mail", "contact", "write", "address", "courriel", "correo"},
    {"ip", "host", "server", "address", "client", "ipv6"},
    {"card", "visa", "mastercard", "amex", "credit", "debit", "payment", "karte", "carte", "tarjeta"},
    {"phone", "tel", "telephone", "call", "mobile", "fax", "cell", "telefon", "téléphone", "teléfono"},
]
OTHER_CUES = {"version", "isbn", "issn", "order", "invoice", "serial", "total", "page", "id", "no", "article", "ticket"}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match of the strict patterns that passes its check."""
    spans, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            spans.append((0, start, after))
        at = text.find("@", max(at + 1, after))
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split("."))]
    for m in CARD.finditer(text):
        if len(m.group()) >= 16 and 16 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return spans


def votes(kind: int, text: str, start: int, end: int, strict: bool) -> list[int]:
    """Each labeller's vote on a span: 1 for, 0 against, 2 for none."""
    span = text[start:end]
    digits = _digits(span)
    if kind == 0:
        listed = int(re.split(r"\W+", span)[-1].lower() in DOMAIN_ENDINGS)
    elif kind == 2:
        listed = int(digits.startswith(CARD_ISSUERS) and luhn(digits))
    elif kind == 3:
        listed = int(8 <= len(digits) <= 15 and len(set(digits)) > 2)
    else:
        listed = int(len(set(span)) > 2)
    near = {w.strip(".,:;()").lower() for w in (text[max(0, start - 40):start] + " " + text[end:end + 20]).split()}
    context = 1 if near & CUES[kind] else 0 if near & OTHER_CUES else 2
    alone = int(not (start and text[start - 1].isalnum()) and not text[end:end + 1].isalnum())
    return [int(strict), listed, context, alone]


def proposals(text: str) -> list[tuple[int, int, int, bool, str, int]]:
    """Strict and looser spans: kind, start, end, whether strict, votes as text, and length class."""
    if not MAYBE.search(text):
        return []
    spans = [(*s, True) for s in strict_spans(text)]
    taken = bytearray(len(text))  # 1 for each character inside a span
    for _, a, b, _ in spans:
        taken[a:b] = b"\1" * (b - a)
    for kind, pattern in enumerate(LOOSE):
        for m in pattern.finditer(text):
            a, b = m.span()
            if taken.find(1, a, b) < 0:
                spans.append((kind, a, b, False))
                taken[a:b] = b"\1" * (b - a)
    return [(k, a, b, s, "".join(map(str, votes(k, text, a, b, s))), min((b - a) // 4, 9)) for k, a, b, s in spans]


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior that a span is personal data for each vote pattern (rows of 0, 1 and 2 for none)."""
    belief = np.clip((patterns == 1).sum(1) / np.maximum(1, (patterns != 2).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        logit = np.full(len(patterns), np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1)))
        for votes_ in patterns.T:
            for vote in (0, 1):
                cast, given = votes_ == vote, votes_ != 2
                yes = (counts[cast] @ belief[cast] + (2 if vote else 1)) / (counts[given] @ belief[given] + 3)
                no = (counts[cast] @ (1 - belief[cast]) + (1 if vote else 2)) / (counts[given] @ (1 - belief[given]) + 3)
                logit[cast] += np.log(yes / no)
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def features(kind: np.ndarray, patterns: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What the span classifier sees: kind, length class, and all votes but the strict pattern's."""
    parts = [np.eye(len(KINDS))[kind], np.eye(10)[size]] + [np.eye(3)[v] for v in patterns.T[1:]]
    return np.concatenate(parts, axis=1)


def train(x: np.ndarray, belief: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by gradient descent."""
    weights, share = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-x @ weights)) - belief
        weights -= 2.0 * (x.T @ (error * share) + 1e-4 * weights)
    return weights


def span_model(docs: DataFrame) -> np.ndarray:
    """Estimate the labellers' reliabilities on all documents and train the span classifier."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p[0], p[4], p[5]) for text in batch.column("text") for p in proposals(text.as_py() or "")]
            kind, pattern, size = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind, pa.int32()), pa.array(pattern, pa.string()), pa.array(size, pa.int32())], names=["kind", "votes", "size"])

    rows = (docs.select("text").mapInArrow(count, "kind int, votes string, size int")
            .groupBy("kind", "votes", "size").count().orderBy("kind", "votes", "size").collect())
    if not rows:
        return np.zeros(len(KINDS) + 10 + 9)
    patterns = np.array([[int(v) for v in r["votes"]] for r in rows])
    counts = np.array([r["count"] for r in rows], "f8")
    belief = reliabilities(patterns, counts)
    return train(features(np.array([r["kind"] for r in rows]), patterns, np.array([r["size"] for r in rows])), belief, counts)


def spans_of(text: str | None, weights: np.ndarray) -> list[dict]:
    """Strict spans, and looser ones that the classifier takes for personal data, by kind and start."""
    found = proposals(text or "")
    loose = [p for p in found if not p[3]]
    if loose:
        x = features(np.array([p[0] for p in loose]), np.array([[int(v) for v in p[4]] for p in loose]), np.array([p[5] for p in loose]))
        loose = [p for p, z in zip(loose, x @ weights) if z >= 0]
    kept = sorted([p for p in found if p[3]] + loose)
    return [{"kind": p[0], "start": p[1], "end": p[2], "strict": p[3]} for p in kept]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``_spans`` (kind, start, end, strict) to each document, in characters, by kind and start.

    Strict matches always stay; looser ones need a classifier probability of at least 0.5.

    Odd input: a null or empty text has no spans; repeated rows give repeated results; all
    columns are kept; an empty table gives an empty result. Texts are read whole, in time
    proportional to their length.
    """
    ship_package(docs.sparkSession)
    weights = span_model(docs)

    @F.pandas_udf("array<struct<kind:int,start:int,end:int,strict:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([spans_of(text, weights) for text in texts])

    return docs.withColumn("_spans", spans("text"))


def redacted(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced by its kind; of overlapping spans the first one names the place."""
    parts, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets; other columns stay.

    Spans are found and replaced in one function, so that a task needs one Python worker and not two.
    """
    ship_package(docs.sparkSession)
    weights = span_model(docs)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(text, spans_of(text, weights)) for text in texts], dtype=object)

    return docs.withColumn("text", replaced("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    def written(spans):
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("_spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")

    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                        F.sha2(written(F.filter("_spans", lambda s: s["strict"])), 256).alias("base_sha256"),
                        written(F.col("_spans")).alias("spans"))
