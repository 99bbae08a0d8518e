"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from claimgauge.llm.pii import detect_pii, redact_pii
from claimgauge.llm.queries import personal_data_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    uses_python_udf,
    with_conflicting_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def is_card(match):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        12 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(count):
    fragments = [
        *"0159.. -+@_()aé😀\n",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "+1 234 567 8901",
        "a@b.c",
    ]
    fragments += ["256", "0000", "x" * 300]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def test_base_spans_match_reference_regexes(spark):
    texts = [
        *generate_fuzz_texts(1500),
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
    ]
    for row in detect_pii(documents(spark, texts)).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_PII_RULES
        ]
        assert actual == reference_spans(row.text), row.text


def test_corpus_report_matches_reference(spark, corpus, corpus_dir):
    report = personal_data_report(spark, corpus_dir)
    assert not uses_python_udf(report)
    for row, doc in zip(collect_sorted(report), collect_sorted(corpus), strict=True):
        spans = reference_spans(doc.text)
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("{}:{}:{}".format(*s) for s in spans).encode()
            ).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PII_RULES
        ]


def test_extended_pii_types_require_valid_checksum_or_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB82WEST12345698765432": ["iban"],
        "pay to GB83WEST12345698765432": [],
        "my SSN is 123-45-6789.": ["ssn"],
        "part 123-45-6789.": [],
        "ssn 666-45-6789": [],
        "ssn " + "far " * 20 + "123-45-6789": [],
        "call (415) 555-0134 or 415.555.0135 by phone": ["local_phone", "local_phone"],
        "(415) 555-0134": [],
        "call +1 (415) 555-0134": ["phone"],
    }
    for row in detect_pii(documents(spark, cases)).collect():
        assert [span.kind for span in row.spans] == cases[row.text], row.text


def test_redacts_numbers_with_trailing_text_without_false_positives(spark):
    cases = {
        "IBAN BE68 5390 0754 7034 BIC ABCDBEBB": "IBAN [IBAN] BIC ABCDBEBB",
        "ES9121000418450200051332 EUR 20": "[IBAN] EUR 20",
        "card 4111 1111 1111 1111 12/25": "card [EMBEDDED_CARD] 12/25",
        "amex 3782 822463 10005 1234": "amex [EMBEDDED_CARD] 1234",
        "from 2001:db8::8a2e:370:7334.": "from [IPV6].",
        "[2001:0db8:0:0:0:8a2e:0370:7334]:443": "[[IPV6]]:443",
    }
    non_pii_texts = [
        "BE69 5390 0754 7034 BIC",
        "rows 4111 1111 1111 1111 12",
        "card 4111 1111 1111 1112 13/25",
    ]
    non_pii_texts += ["10/Oct/2023:13:55:36", "2001::db8::1", "2001:1:2:3:4:5:6:7:8"]
    redacted = collect_sorted(redact_pii(documents(spark, [*cases, *non_pii_texts])))
    assert [row.text for row in redacted] == [*cases.values(), *non_pii_texts]


def test_context_adjusts_score_without_dropping_base_spans(spark):
    rows = collect_sorted(
        detect_pii(
            documents(spark, ["version 1.2.3.4", "at 1.2.3.4", "1.2.3.4 is the server"])
        )
    )
    assert [row.spans[0].score for row in rows] == [0.5, 0.7, 1.0]


def test_long_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "x@" + "a." * 100_000 + "b",
        "é a@b.cd " * 40_000,
    ]
    docs = documents(spark, texts)
    rows = collect_sorted(detect_pii(docs))
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 40_000]
    assert rows[-1].spans[-1].end == len(texts[-1]) - 1
    assert collect_sorted(redact_pii(docs))[-1].text == "é [EMAIL] " * 40_000


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs = with_conflicting_columns(
        documents(spark, [*generate_fuzz_texts(400), *EDGE_CASE_TEXTS]), "spans"
    )
    for detected, redacted in zip(
        collect_sorted(detect_pii(docs)), collect_sorted(redact_pii(docs)), strict=True
    ):
        expected, offset = "", 0
        for span in detected.spans:
            if span.start >= offset:
                expected += f"{detected.text[offset : span.start]}[{span.kind.upper()}]"
            offset = max(offset, span.end)
        assert redacted.text == (detected.text and expected + detected.text[offset:])
        assert redacted.spans == "extra"


def test_duplicate_rows_are_each_redacted(spark):
    docs = documents(spark, ["write to nobody@example.org"])
    assert redact_pii(docs.union(docs)).collect() == [(0, "write to [EMAIL]")] * 2


def test_empty_table(spark):
    assert detect_pii(documents(spark, [])).collect() == []
