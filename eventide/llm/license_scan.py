"""Find licence statements with ordered signature rules.

A rule is a regular expression over a text's lower-case words (joined by one
space), gated by words that must all occur in the text before it is tried. The
rule list comes from a table of licences and a few ways of stating one. Where
detections overlap, earlier rules win: a detection inside another's words is
dropped, unless its rule always reports.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import ALPHANUMERIC, LOWER, find_words, in_slices
from eventide.plans.shipping import ship_package
from eventide.sources.feed import read_table

# Phrases that are reported wherever they stand, with their labels.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

# Label, name as a pattern over lower-case words, and the words that gate it: every text that matches has one.
LICENSES = [
    ("agpl-3", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)(?:(?: ?v| version)? ?3(?: 0)?)?", "affero|agpl|agpl3|agplv|agplv3"),
    ("lgpl-3", r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl)(?: ?v| version)? ?3(?: 0)?", "lesser|lgpl|lgpl3|lgplv|lgplv3"),
    ("lgpl-2", r"(?:gnu )?(?:lesser general public licen[sc]e|library general public licen[sc]e|lgpl)(?: ?v| version)? ?2(?: [01])?",
     "lesser|library|lgpl|lgpl2|lgplv|lgplv2"),
    ("lgpl", r"(?:gnu )?(?:lesser general public licen[sc]e|library general public licen[sc]e|lgpl)", "lesser|library|lgpl"),
    ("gpl-3", r"(?:gnu )?(?:general public licen[sc]e|gpl)(?: ?v| version)? ?3(?: 0)?", "general|gpl|gpl3|gplv|gplv3"),
    ("gpl-2", r"(?:gnu )?(?:general public licen[sc]e|gpl)(?: ?v| version)? ?2(?: 0)?", "general|gpl|gpl2|gplv|gplv2"),
    ("gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)", "general|gpl"),
    ("gfdl", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)(?: version)?(?: 1(?: [0-3])?)?", "documentation|gfdl"),
    ("apache-2", r"(?:apache licen[sc]e|apache)(?: ?v| version)? ?2(?: 0)?", "apache|apache2|apachev|apachev2"),
    ("apache-1", r"(?:apache licen[sc]e|apache)(?: ?v| version)? ?1(?: [01])?", "apache|apache1|apachev|apachev1"),
    ("apache", r"apache(?: software)? licen[sc]e", "apache"),
    ("mit", r"(?:mit|expat) licen[sc]e", "mit|expat"),
    ("bsd-3", r"(?:3 clause bsd|bsd 3 clause|new bsd|revised bsd|modified bsd)(?: licen[sc]e)?", "bsd"),
    ("bsd-2", r"(?:2 clause bsd|bsd 2 clause|simplified bsd|freebsd)(?: licen[sc]e)?", "bsd|freebsd"),
    ("bsd-4", r"(?:4 clause bsd|bsd 4 clause|original bsd)(?: licen[sc]e)?", "bsd"),
    ("0bsd", r"(?:0bsd|bsd zero clause|zero clause bsd)(?: licen[sc]e)?", "0bsd|bsd"),
    ("bsd", r"bsd(?: style)? licen[sc]e", "bsd"),
    ("isc", r"isc licen[sc]e", "isc"),
    ("mpl-2", r"(?:mozilla public licen[sc]e|mpl)(?: ?v| version)? ?2(?: 0)?", "mozilla|mpl|mpl2|mplv|mplv2"),
    ("mpl-1", r"(?:mozilla public licen[sc]e|mpl)(?: ?v| version)? ?1(?: [01])?", "mozilla|mpl|mpl1|mplv|mplv1"),
    ("epl-2", r"(?:eclipse public licen[sc]e|epl)(?: ?v| version)? ?2(?: 0)?", "eclipse|epl|epl2|eplv|eplv2"),
    ("epl-1", r"(?:eclipse public licen[sc]e|epl)(?: ?v| version)? ?1(?: 0)?", "eclipse|epl|epl1|eplv|eplv1"),
    ("eupl", r"(?:european union public licen[sc]e|eupl)(?: v| version)?(?: 1(?: [0-2])?)?", "european|eupl"),
    ("cddl-1", r"(?:common development and distribution licen[sc]e|cddl)(?: 1(?: [01])?)?", "cddl|distribution"),
    ("cpl-1", r"common public licen[sc]e(?: version)?(?: 1(?: 0)?)?", "common"),
    ("artistic-2", r"artistic licen[sc]e(?: version)? ?2(?: 0)?", "artistic"),
    ("artistic-1", r"artistic licen[sc]e(?: version)?(?: 1(?: 0)?)?", "artistic"),
    ("boost-1", r"boost software licen[sc]e(?: version)?(?: 1(?: 0)?)?", "boost"),
    ("zlib", r"zlib(?: libpng)? licen[sc]e", "zlib"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("wtfpl", r"wtfpl(?: version)?(?: 2)?", "wtfpl"),
    ("postgresql", r"postgresql licen[sc]e", "postgresql"),
    ("python-2", r"(?:python software foundation|psf) licen[sc]e(?: version)?(?: 2)?", "python|psf"),
    ("ofl-1", r"(?:sil )?open font licen[sc]e(?: version)?(?: 1(?: [01])?)?", "font"),
    ("odbl-1", r"(?:open database licen[sc]e|odbl)(?: v?1(?: 0)?)?", "database|odbl"),
    ("ms-pl", r"microsoft public licen[sc]e", "microsoft"),
    ("cc0-1", r"(?:cc0|creative commons zero)(?: 1(?: 0)?)?", "cc0|creative"),
    ("cc-by-nc-sa", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4](?: [05])?)?", "cc|creative"),
    ("cc-by-nc-nd", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4](?: [05])?)?", "cc|creative"),
    ("cc-by-nc", r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4](?: [05])?)?", "cc|creative"),
    ("cc-by-sa", r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4](?: [05])?)?", "cc|creative"),
    ("cc-by-nd", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4](?: [05])?)?", "cc|creative"),
    ("cc-by", r"(?:cc by|creative commons attribution)(?: [1-4](?: [05])?)?", "cc|creative"),
    ("all-rights-reserved", r"all rights reserved", "reserved"),
    ("public-domain", r"(?:in|into|to) the public domain", "domain"),
]

# Ways of stating a licence, the word that gates each, and how sure it makes a detection.
STATEMENTS = [
    (r"spdx licen[sc]e identifier {}", "spdx", 1.0),
    (r"(?:licensed|released|distributed|available|published|provided)(?: to you)? under(?: the)?(?: terms of the)? {}", "under", 0.95),
    (r"(?:subject to|governed by|terms and conditions of|terms of|conditions of) the {}", "the", 0.9),
    (r"(?:licen[sc]e|licensed|copyright) {}", "license|licence|licensed|copyright", 0.85),
    (r"{}", "", 0.7),
]


@dataclass(frozen=True)
class Rule:
    """``gates`` holds groups of words; one of each group must occur in the text."""

    name: str
    label: str
    pattern: str
    gates: tuple[tuple[str, ...], ...]
    sure: float
    always: bool = False


@lru_cache(maxsize=1)
def standard_rules() -> tuple[Rule, ...]:
    """All phrases, then every licence in every way of stating it, strongest statement first."""
    rules = [Rule(f"phrase:{label}", label, re.escape(phrase), tuple((w,) for w in phrase.split()), 0.9, True)
             for phrase, label in PHRASES]
    for statement, gate, sure in STATEMENTS:
        for label, name, words in LICENSES:
            gates = tuple(tuple(g.split("|")) for g in (words, gate) if g)
            rules.append(Rule(f"{label}:{sure}", label, statement.format(f"(?:{name})"), gates, sure))
    return tuple(rules)


def detect(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[str, str, int, int, float]]:
    """Detections (rule, label, first word, word after the last, sureness) in words joined by spaces."""
    found = []
    reach: dict[int, int] = {}  # for each word inside a detection, the furthest end of those around it
    text = f" {text} "
    for rule, pattern in rules:
        at = start = 0
        for hit in pattern.finditer(text):
            start += text.count(" ", at, hit.start())
            at = hit.start()
            end = start + hit.group().count(" ")
            if rule.always or reach.get(start, 0) < end:
                found.append((rule.name, rule.label, start, end, rule.sure))
                if not rule.always:
                    reach.update((word, max(end, reach.get(word, 0))) for word in range(start, end))
    return found


def scan_licenses(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``detections`` (rule, label, first_word, end_word, sure).

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case, counted from 0.

    Odd input: a null or empty text has no words and no detections; repeated rows
    give repeated results; a null ``doc_id`` is kept; other columns are ignored;
    an empty table gives an empty result. Texts of any length are read whole.
    """
    ship_package(docs.sparkSession)
    rules = standard_rules() if rules is None else rules
    gate_words = sorted({w for r in rules for group in r.gates for w in group})
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(r, re.compile(f" {r.pattern}(?= )")) for r in rules]
        names = find_words(pa.array(gate_words), ALPHANUMERIC, LOWER).name
        order = np.argsort(names)
        names, by_name = names[order], [gate_words[i] for i in order]
        for batch in in_slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
            at = np.minimum(np.searchsorted(names, words.name), len(names) - 1)
            gate = np.flatnonzero(names[at] == words.name)
            present: dict[int, set[str]] = {}
            for row, word in np.unique(np.stack([words.row[gate], at[gate]]), axis=1).T.tolist():
                present.setdefault(row, set()).add(by_name[word])
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, there in present.items():
                tried = [x for x in patterns if all(not there.isdisjoint(group) for group in x[0].gates)]
                if tried:
                    a, b = words.first[row:row + 2]
                    joined = " ".join([LOWER[words.data[s:e]].tobytes().decode("utf-8", "replace")
                                       for s, e in zip(words.start[a:b].tolist(), words.end[a:b].tolist())])
                    found[row] = [dict(zip(("rule", "label", "first_word", "end_word", "sure"), x)) for x in detect(joined, tried)]
            kind = pa.list_(pa.struct([("rule", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                                       ("end_word", pa.int64()), ("sure", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(found, kind)],
                names=["doc_id", "n_words", "detections"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words long, detections array<struct<rule:string, label:string, "
              "first_word:long, end_word:long, sure:double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of each document, with the count and range of the standing phrases.

    ``score`` is the sureness of the surest detection, 0 without one.
    """
    def labels(of: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{of}.label"))), ",")

    scanned = scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("detections", lambda d: d["rule"].startswith("phrase:"))
    return (scanned.withColumn("phrases", phrases)
            .select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                    F.array_min("phrases.first_word").alias("first_word"),
                    F.array_max("phrases.first_word").alias("last_word"),
                    labels("phrases").alias("base_labels"), labels("detections").alias("labels"),
                    F.coalesce(F.array_max("detections.sure"), F.lit(0.0)).alias("score")))
