"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import hashlib
import re

from pyspark.sql import functions as F

from runaudit.llm import personal_data, queries
from tests.llm.texts import EDGE_CASE_ROWS, generate_random_texts, sort_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        digit * 2 - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def compute_reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_PII_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_anchor_expansion_matches_reference_regexes_on_edge_cases(docs_of):
    fragments = [
        *"@@...+- ()a1😀٣",
        "b.c",
        "1.2",
        "007.",
        "255",
        "256",
        "+49",
        "4111",
        "1111",
        "4111 1111 1111 1111",
    ]
    long_rows = [(5000, "é a@b.co 1.2.3.4, " * 20_000), (5001, "0" * 5000 + "1.2.3.4")]
    rows = [*generate_random_texts(fragments, 4000, 30), *EDGE_CASE_ROWS, *long_rows]
    actual = personal_data.find(docs_of(rows)).collect()
    expected = [(doc_id, compute_reference_spans(text)) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(expected)
    assert {span[0] for _, spans in expected[:4000] for span in spans} == set(
        personal_data.BASE_KINDS
    )


def test_masks_additional_pii_detected_by_schemes_and_context_keywords(docs_of):
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 BIC": "IBAN: <IBAN> BIC",
        "IBAN: DE88 3704 0044 0532 0130 00": None,
        "Account no. 12-345678.": "Account no. <ACCOUNT>.",
        "myaccount 12345678": None,
        "SSN 078-05-1120": "SSN <SOCIAL_SECURITY>",
        "SSN 000-05-1120": None,
        "ssh://ann:pw@host.example/x": "ssh://<LOGIN>/x",
        "https://host.example/a": None,
        "tel:555-0100": "tel:<LOCAL_PHONE>",
        "at 12 Old Mill Road, then": "at <STREET>, then",
        "at 12 Old Mill Roadhouse": None,
        "😀 ann@example.com or +1 (202) 555-0100": "😀 <EMAIL> or <PHONE>",
        "": None,
        None: None,
    }
    spans_df = personal_data.find(docs_of(enumerate(cases)))
    masked = dict(
        spans_df.select("text", personal_data.mask_spans(F.col("spans"))).collect()
    )
    assert masked == {text: expected or text for text, expected in cases.items()}


def test_query_reports_spans_for_base_pii_kinds(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        spans = compute_reference_spans(text)
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_PII_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert sort_rows(
        queries.find_personal_data(spark, sample_dir).collect()
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)
