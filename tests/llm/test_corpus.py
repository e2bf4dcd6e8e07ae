"""Corpus operators against brute force on small tables built here.

All names, numbers, keys and insults in these texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import (decontamination, license_scan, near_duplicates, packing, personal_data, quality, secrets,
                          substring_dedup, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string, score string, label string, n_chars long"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("ab cd ef gh ij kl mn op".split()) + rng.choice("ra re ri ro ru".split()) + rng.choice("xyzst") for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with columns whose names clash with those the operators add."""
    rows = [(i, t, None, "x", "x", "x", "x", 0) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    shared, long = words(40, 1), words(30_000, 2)
    plain = [" ".join(words(120, k)) for k in range(10, 40)]
    return [None, "", " \n\t", "one two", " ".join(shared), " ".join(words(30, 3) + shared[5:18] + words(30, 4)),
            " ".join(words(30, 5) + shared[5:17] + words(30, 6)), " ".join(long), " ".join(long[:-1] + ["other"]),
            "the " * 300, plain[0], plain[0], plain[0] + " more", *plain]


def test_substring_dedup_removes_exactly_the_repeated_windows(spark, texts):
    ids = [*range(len(texts) - 1), None]
    split = [(t or "").encode().split() for t in texts]
    rank = [10**12 if i is None else i for i in ids]
    least = {}
    for i, w in zip(rank, split):
        for k in range(len(w) - 12):
            least[tuple(w[k:k + 13])] = min(i, least.get(tuple(w[k:k + 13]), i))
    want = set()
    for i, r, w in zip(ids, rank, split):
        gone = {k + j for k in range(len(w) - 12) if least[tuple(w[k:k + 13])] < r for j in range(13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want.add((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    for size in (8 << 20, 30_000):
        got = substring_dedup.drop_repeats(table(spark, texts, ids), block_bytes=size).drop("kept_text").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(ids)


def test_near_duplicates_equal_the_exact_classes(spark, texts):
    def shingles(t):
        w = (t or "").split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = near_duplicates.group_near_duplicates(table(spark, texts)).collect()
    assert sorted(map(tuple, got)) == list(enumerate(root))


def test_edited_copies_of_one_text_share_its_class(spark):
    # Made-up copies: each is similar to the original, few are similar to one another.
    original, rng = [f"w{k}" for k in range(400)], random.Random(5)
    copies = []
    for k in range(300):
        copy = original[:]
        for spot in rng.sample(range(5, 395, 10), 6):
            copy[spot] = f"new{k}"
        copies.append(" ".join(copy))
    got = near_duplicates.group_near_duplicates(table(spark, [*copies, " ".join(original)])).collect()
    assert {r["class_id"] for r in got} == {0}


def test_texts_written_several_times_stay_near_duplicates(spark):
    once = [" ".join(words(500, k)) for k in range(300, 320)]
    docs = table(spark, [*once, *(" ".join([t] * 3) for t in once)])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {k: k % 20 for k in range(40)}


def test_texts_of_a_band_are_all_compared(spark):
    # Two chains of similar sets and one set apart, all in one band, each a class of its own at first.
    sets = [np.arange(k, k + 100, dtype="<u4") for k in (*range(0, 200, 10), *range(1000, 1200, 10), 5000)]
    rows = [(k, 1, k, bytearray(x.tobytes())) for k, x in enumerate(sets)]
    met = spark.createDataFrame(rows, "node long, band long, root long, shingles binary")
    for size in (1 << 17, 900):
        links = near_duplicates.compare_apart(met.drop("shingles"), met.select("node", "shingles"), 0.8, size)
        got = {r["a"]: r["b"] for r in near_duplicates.classes(links).collect()}
        assert got == {k: 0 if k < 20 else 20 for k in range(40) if k not in (0, 20)}


def test_quality_measures(spark, texts):
    docs = table(spark, [*texts, "a #b\na #b\n\n \nc|d"])
    got = {r["doc_id"]: r for r in quality.with_quality(docs, [0.0] * 8).select("doc_id", "_measures.*", "_verdict.*").collect()}
    for i, t in enumerate([*texts, "a #b\na #b\n\n \nc|d"]):
        w = (t or "").split()
        runs = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert r["kept"] == (len(w) >= 50 and 100 * len(covered) <= 50 * len(w))


def test_packing_keeps_every_token_once(spark, texts):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [*texts, "a  b \n c", "it's <|endoftext|> x", "\u00a0\u2003é 東京 12,5"]
    rows = packing.pack(table(spark, odd), os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=True).collect()
    for i, t in enumerate(odd):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [x for r in pieces for x in r["ids"]] == ids and {r["doc_tokens"] for r in pieces} == {len(ids)}
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024


def test_packing_cuts_large_batches_in_slices():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encode = packing.Encoder(f.read())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": ["some words " * 1000 + "end"] * 1000})
    out = list(packing.cut_batches(iter([batch]), encode, 1024, 0, True))
    assert 3 * max(b.nbytes for b in out) < sum(b.nbytes for b in out)
    assert sum(b.column("length").to_numpy().sum() for b in out) == 1000 * out[0].column("doc_tokens")[0].as_py()


def test_urls(spark):
    urls = ["http://A.Example.org/es/x?q", "x://example.org/en/12", "http://org", "http://b.com/de/#a", "http://com.net/de/", None, "no host", "http://b.com/fr"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == 9
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == {
        0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: (None, "allow"), 3: ("com/de/", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_secrets_and_personal_data(spark):
    made_up = ["é token = \"abcdef123\" x", "secret=token:abcdefg AKIA" + "B7" * 8, "0123456789abcdef" * 2, "ghp_" + "a1B" * 13, None]
    found = {r["doc_id"]: [(s["start"], secrets.RULES[s["kind"]].kind, s["end"]) for s in r["spans"]]
             for r in secrets.find_secrets(table(spark, made_up)).collect()}
    assert found == {0: [(2, "assign", 20)], 1: [(21, "access", 41)], 2: [(0, "hex", 32)], 3: [(0, "github", 43)], 4: []}
    people = ["write x.y@mail.example.com or +1 (555) 555-0100", "a" * 50_000 + "@", "9" * 50_000, "4111 1111 1111 1111; 1.2.3.4 1.2.3.400", None]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(table(spark, people)).collect()}
    assert redacted == {0: "write <EMAIL> or <PHONE>", 1: people[1], 2: people[2], 3: "<CARD>; <IP> 1.2.3.400", 4: None}


def test_redaction_needs_one_python_worker_a_task(spark):
    plan = corpus_pipeline.redact(spark, table(spark, ["call me"]), "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_licenses(spark):
    stated = ["Licensed under the Apache License, Version 2.0.", "Under the MIT license", "CC BY-NC 4.0", "mit der Zeit", None]
    found = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in license_scan.scan_licenses(table(spark, stated)).collect()}
    assert found == {0: {"apache-2"}, 1: {"mit"}, 2: {"cc-by-nc"}, 3: set(), 4: set()}
    assert len(license_scan.standard_rules()) > 200


def spelled(pattern):
    """All texts that a pattern of groups, choices, options and character sets matches."""
    def forms(part):
        out = [""]
        for kind, value in part:
            kind = str(kind)
            if kind == "LITERAL":
                more = [chr(value)]
            elif kind == "IN":
                more = [chr(c) for k, v in value for c in ([v] if str(k) == "LITERAL" else range(v[0], v[1] + 1))]
            elif kind == "MAX_REPEAT":
                assert value[:2] == (0, 1)
                more = ["", *forms(value[2])]
            elif kind == "SUBPATTERN":
                more = forms(value[3])
            else:
                assert kind == "BRANCH"
                more = [x for choice in value[1] for x in forms(choice)]
            out = [a + b for a in out for b in more]
        return out

    return forms(re._parser.parse(pattern))


def test_every_form_of_a_license_passes_its_gate(spark):
    for _, name, gate in license_scan.LICENSES:
        assert not [x for x in spelled(name) if not set(gate.split("|")) & set(x.split())], name
    for statement, gate, _ in license_scan.STATEMENTS:
        assert not gate or not [x for x in spelled(statement.replace("{}", "x")) if not set(gate.split("|")) & set(x.split())]
    stated = ["released under the General Public License version 3", "GPLv3", "LGPLv2.1 or later", "AGPLv3", "the Lesser General Public License"]
    found = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in license_scan.scan_licenses(table(spark, stated)).collect()}
    assert found == {0: {"gpl-3"}, 1: {"gpl-3"}, 2: {"lgpl-2"}, 3: {"agpl-3"}, 4: {"lgpl"}}


def test_leaks_are_found_when_edited(spark):
    item = words(50, 99)
    edited = item[:20] + ["new"] + item[20:35] + item[37:]
    docs = table(spark, [" ".join(words(50, 98) + item + words(50, 97)), " ".join(words(500, 96) + edited), " ".join(words(600, 95)), None])
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(got) == {(0, 7), (1, 7)} and got[0, 7] == 1.0 > got[1, 7] >= 0.5


def test_leaks_that_keep_few_ngrams_are_found(spark):
    # Made-up items: one has a single copy with every 7th word changed, the other also has whole copies elsewhere.
    alone, spread = words(50, 90), words(50, 91)

    def changed(item):
        return " ".join("new" if k % 7 == 6 else w for k, w in enumerate(item))

    docs = table(spark, [changed(alone), changed(spread), *[" ".join(words(20, k) + spread) for k in range(5)], " ".join(words(600, 95))])
    benchmark = spark.createDataFrame([(1, " ".join(alone)), (2, " ".join(spread))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 1), *((k, 2) for k in range(1, 7))}


def test_toxicity_on_held_out_texts(spark):
    # Invented insults stand for toxic text.
    texts = [" ".join(words(60, k) + (["grumblefink", "snotwaddle", "dunderclot"] if k % 4 == 0 else []) + words(60, k + 5000)) for k in range(400)]
    docs = table(spark, [*texts, None])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([got[k] == int(k % 4 == 0) for k in range(300, 400)]) >= 0.9 and got[400] == 0


@pytest.mark.parametrize("insults", [["grumblefink", "snotwaddle", "dunderclot"], ["zug", "bof", "qi"]])
def test_toxicity_with_quotations_and_wrong_labels(spark, insults):
    # Invented insults, some of them short. Some ordinary texts quote one, and some toxic texts are labelled ordinary.
    def text(k):
        return " ".join(words(60, k) + (insults if k % 4 == 0 else [insults[k % 3]] if k % 40 == 1 else []) + words(60, k + 5000))

    docs = table(spark, [text(k) for k in range(400)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0 and k % 60 != 0)) for k in range(300)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([got[k] == int(k % 4 == 0) for k in range(300, 400)]) >= 0.9


def test_empty_tables(spark):
    docs = table(spark, []).select("doc_id", "text")
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (substring_dedup.drop_repeats(docs), near_duplicates.group_near_duplicates(docs), packing.pack(docs, ranks),
                   secrets.find_secrets(docs), personal_data.redact(docs), license_scan.scan_licenses(docs),
                   decontamination.find_leaks(docs, benchmark)):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents_once(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name


def test_url_rules_equal_a_plain_search(spark):
    # Made-up hosts and rules; two rules of one length, and a host of very many labels.
    rules = [*url_filter.RULES, ("b.net", "/abc", "allow"), ("a.b.net", "/a", "block"), ("net", "/", "block")]
    hosts = ["a.b.net", "b.net", "xb.net", "com", "www.example.org", "", ".", "a." * 100_000 + "net"]
    urls = [(k, f"http://{h}{p}") for k, (h, p) in enumerate((h, p) for h in hosts for p in ("", "/", "/abcd", "/a", "/es/", "/en/12", "/fr/x", "/de/"))]
    got = url_filter.judge(spark.createDataFrame(urls, "page_id long, url string"),
                           spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    for r in got:
        fits = [(len(h + p), v, h + p) for h, p, v in rules if ("." + r["host"]).endswith("." + h) and r["path"].startswith(p)]
        assert (r["verdict"], r["rule"]) == (max(fits)[1:] if fits else ("allow", None)), (r["host"][:30], r["path"])
    assert len(got) == len(urls)


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    judged = toxicity.document_toxicity(spark, folder).where("held_out")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in judged.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect()}
    # A quarter of the documents labelled toxic there hold nothing that sets them apart.
    assert counts[1, 1] >= 52 and counts[0, 1] <= 0.01 * counts[0, 0]
