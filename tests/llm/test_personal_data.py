"""Spans of personal data equal those of a plain search; credentials are learned from votes.  All data are made up."""

from __future__ import annotations

import re
import time

from faretrail.llm.personal_data import PATTERNS, find_personal_data, labeler_chances

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXTS = [
    "ü a.b@c.de, x@y, a@b.c@d.e_f@g.h-i.j 漢字 z@1.2.",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0255 0.0.0.0 00000000000000000001.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 2 5500005555555559999",
    "+1 (386) 555-3733 +12 +1234567 +12345678 +1 234 567 890 123 456 7 ++49.30.123456",
    None,
    "",
    "7" * 40_000 + " " + "a" * 40_000 + "@" + "b" * 10 + ".c",
    "+1 (386) 555-3733 4111111111111111 me@x.org 9.9.9.9" * 30,
]
TOKENS = [f'{name} {sign} "{i:02}f3ab9c7d5e1f2a4b6c8d{i}"' for i, (name, sign) in enumerate([("token", "="), ("password", ":")] * 20)]


def plain(text):
    found = {kind: [] for kind in PLAIN}
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found[kind].append(match.span())
    return found


def test_spans_equal_a_plain_search(spark):
    rows = [(i, t, "own") for i, t in enumerate([*TEXTS, *TEXTS[:2]])]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, email string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert {kind: [tuple(s) for s in row[kind]] for kind in PATTERNS} == plain(rows[row.doc_id][1])


def test_time_grows_with_the_length_of_a_text(spark):
    """Made-up addresses: a text of 100,000 tokens takes seconds, and places far into it are right."""
    text = " ".join(f"user{i}@mail{i % 7}.example.org" for i in range(100_000))
    began = time.monotonic()
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - began < 60
    assert [text[s.start : s.end] for s in row.email] == text.split(" ")


def test_credentials_are_told_from_other_tokens(spark):
    others = [f"room{i}2345 in building7{i} of 2024-01-{i:02}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(TOKENS + others)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        text = (TOKENS + others)[row.doc_id]
        assert [text[s.start : s.end] for s in row.credential] == (text.split('"')[1:2] if row.doc_id < len(TOKENS) else [])


def test_empty_tables_and_votes(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert find_personal_data(spark.createDataFrame([(1, "no tokens")], "doc_id long, text string")).first().credential == []
    chances = labeler_chances([((1, 1, 1), 30), ((0, 0, 0), 900), ((1, 0, 0), 20), ((0, 1, 1), 10)])
    assert chances[1, 1, 1] > 0.9 > 0.1 > chances[0, 0, 0]
