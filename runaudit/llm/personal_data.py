"""Detect personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds every at-sign, digit pattern, URL scheme and identifier keyword in a text. A small
parser then expands each anchor to a full span and validates it. Parsers never rescan an earlier span of the same
kind, so the runtime is linear in the text length. No shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm import frames

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"[0-9(][().0-9-]{5,20}[0-9](?![0-9])")
_LOGIN_AND_HOST = re.compile(
    r"[\w.%+-]++(?::[^\s/@]*+)?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*"
)
_KEYWORD_SUFFIX = r"(?i: number| no\.?| nr\.?)?[ :#=]{1,4}"
_IBAN = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(_KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,19})(?![ -]?[0-9])")
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SUFFIX
    + r"((?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4})(?![0-9])"
)
_STREET_PREFIX = re.compile(r"(?<![\w.-])[0-9]{1,5}(?: [A-Z][a-z]{1,20}){1,3}\Z")
_MAX_STREET_PREFIX_CHARS = 71


class PiiCandidate(NamedTuple):
    """A text span that matches a PII pattern. Invalid candidates are skipped and not rescanned."""

    start: int
    end: int
    valid: bool = True


# Arguments: the text, the anchor's start and end, and the end of the previous candidate of the same kind (``floor``).
Parser = Callable[[str, int, int, int], PiiCandidate | None]


def find(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the kind, start and exclusive end of each PII match. Offsets are in code points.

    Spans are ordered by start, then by kind. Only spans of different kinds can overlap. Each row is scanned
    independently and in full, so null ids and duplicate rows have no effect, and empty input produces empty output.
    A null or empty text has no spans. An existing ``spans`` column is overwritten; all other columns are preserved.
    """

    @F.arrow_udf(SPANS_DDL)
    def personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton()
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        for texts in batches:
            yield pa.array(
                [_spans(text.as_py(), automaton) for text in texts], spans_type
            )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each downstream use of the column.
    return docs.withColumn("spans", personal_data.asNondeterministic()(frames.text()))


def mask_spans(spans: Column) -> Column:
    """Replace each of the sorted spans in ``text`` with ``<KIND>``. Overlapping spans share one placeholder."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_text(text.as_py(), items.as_py())
                for text, items in zip(texts, span_lists)
            ],
            pa.string(),
        )

    return F.when(F.col("text").isNotNull(), mask(frames.text(), spans))


def _mask_text(text: str, spans: list[dict] | None) -> str:
    parts, offset = [], 0
    for span in spans or []:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"<{span['kind'].upper()}>"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])


def _spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    offsets = [0] * len(KINDS)
    spans = []
    for last, (kind_idx, length) in automaton.iter(text):
        start = last + 1 - length
        if start >= offsets[kind_idx] and (
            candidate := KINDS[kind_idx].parse(text, start, last + 1, offsets[kind_idx])
        ):
            offsets[kind_idx] = candidate.end
            if candidate.valid:
                spans.append((candidate.start, kind_idx, candidate.end))
    return [
        (KINDS[kind_idx].name, start, end) for start, kind_idx, end in sorted(spans)
    ]


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind_idx, kind in enumerate(KINDS):
        for anchor in kind.anchors:
            automaton.add_word(anchor, (kind_idx, len(anchor)))
    automaton.make_automaton()
    return automaton


def _extend_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _starts_word(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _parse_email(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    email_start = _extend_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, start)
    return (
        PiiCandidate(email_start, domain.end())
        if domain and email_start < start
        else None
    )


def _parse_ip_address(
    text: str, start: int, end: int, floor: int
) -> PiiCandidate | None:
    match = _DOTTED_QUAD.match(text, _extend_left(text, start, floor, _DIGITS))
    if match is None:
        return None
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return PiiCandidate(
        *match.span(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> PiiCandidate:
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return PiiCandidate(*match.span(), 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    match = _PHONE.match(text, start)
    return match and PiiCandidate(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    """Return the longest candidate that ends at a word boundary and passes the mod-97 checksum."""
    match = _IBAN.match(text, end)
    if match is None or not _starts_word(text, start):
        return None
    for iban_end in range(match.end(1), match.start(1) + 14, -1):
        iban = text[match.start(1) : iban_end].replace(" ", "")
        number = int(
            "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        )
        if (
            number % 97 == 1
            and text[iban_end - 1] != " "
            and not text[iban_end : iban_end + 1].isalnum()
        ):
            return PiiCandidate(match.start(1), iban_end)
    return None


def _parse_street(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    match = _STREET_PREFIX.search(
        text, max(floor, start - _MAX_STREET_PREFIX_CHARS), start
    )
    return match and PiiCandidate(match.start(), end, not text[end : end + 1].isalnum())


def _make_keyword_parser(pattern: re.Pattern) -> Parser:
    """Build a parser that matches ``pattern`` directly after a keyword starting at a word boundary.

    The span is the pattern's last capture group, or the full match if it has no groups.
    """

    def parse(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
        match = pattern.match(text, end) if _starts_word(text, start) else None
        return match and PiiCandidate(*match.span(pattern.groups))

    return parse


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for keyword in keywords
        for variant in (keyword, keyword.upper(), keyword.title())
    }


def _digit_pairs(*separators: str) -> set[str]:
    return {
        "".join(parts) for parts in product(string.digits, separators, string.digits)
    }


class PiiKind(NamedTuple):
    """A PII kind, its anchors and the parser that expands them. Anchors must be unique across kinds."""

    name: str
    anchors: set[str]
    parse: Parser


KINDS = (
    PiiKind("email", {"@"}, _parse_email),
    PiiKind("ip", _digit_pairs("."), _parse_ip_address),
    PiiKind("card", _digit_pairs("", " ", "-"), _parse_card),
    PiiKind("phone", {f"+{digit}" for digit in string.digits}, _parse_phone),
    PiiKind(
        "local_phone",
        _case_variants("tel:", "sms:", "fax:"),
        _make_keyword_parser(_LOCAL_PHONE),
    ),
    PiiKind(
        "login",
        _case_variants("http://", "https://", "ftp://", "sftp://", "ssh://"),
        _make_keyword_parser(_LOGIN_AND_HOST),
    ),
    PiiKind("iban", _case_variants("iban"), _parse_iban),
    PiiKind(
        "account",
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(_ACCOUNT),
    ),
    PiiKind(
        "social_security",
        _case_variants("ssn", "social security"),
        _make_keyword_parser(_SOCIAL_SECURITY),
    ),
    PiiKind(
        "street",
        {" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard"},
        _parse_street,
    ),
)
