"""Texts with very many findings take time in proportion to their length."""

import re

from eventide.llm import license_scan, personal_data

MANY = 100_000


def test_many_phone_numbers():
    # Made up for the test: local numbers, which only the looser patterns find, and international ones.
    numbers = [f"555 {k % 1000:03d} 4{k % 997:03d}" if k % 2 else f"+49 30 1{k:07d}" for k in range(MANY)]
    text = "; ".join(numbers)
    found = personal_data.proposals(text)
    assert sorted(text[a:b] for _, a, b, *_ in found) == sorted(numbers)
    assert {text[a:b].startswith("+") for _, a, b, strict, *_ in found if strict} == {True}
    spans = [{"kind": kind, "start": a, "end": b} for kind, a, b, *_ in found]
    assert personal_data.redacted(text, spans) == "; ".join(["<PHONE>"] * MANY)


def test_overlapping_spans_are_replaced_once():
    spans = [{"kind": 3, "start": 4, "end": 8}, {"kind": 0, "start": 2, "end": 6}, {"kind": 1, "start": 9, "end": 10}]
    assert personal_data.redacted("0123456789ab", spans) == "01<EMAIL>8<IP>ab"
    assert personal_data.redacted(None, []) is None and personal_data.redacted("", []) == ""


def test_many_license_statements():
    rules = [(r, re.compile(f" {r.pattern}(?= )")) for r in license_scan.standard_rules() if r.label.startswith(("apache", "mit"))]
    found = license_scan.detect(" ".join(["licensed under the mit license and apache license version 2"] * MANY), rules)
    assert len(found) == 4 * MANY  # two phrases, and each licence once
    assert {(label, start % 10, end % 10) for _, label, start, end, _ in found} == {
        ("mit", 1, 5), ("mit", 0, 5), ("apache-2", 6, 0)}
