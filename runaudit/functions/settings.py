"""Parse settings and business rules from the text of a policy file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.text import fully_matches, null_if_empty, trimmed

# The policy version format, and the default for jobs that do not specify a version.
VERSION_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,31}"
DEFAULT_VERSION = "1.1.0"


def is_valid_version(text: Column | str) -> Column:
    """Return whether a string is a well-formed policy version."""
    return fully_matches(text, VERSION_PATTERN)


def _line_value_pattern(prefix: str) -> str:
    return rf"(?:\A|[\r\n])[ \t]*+{prefix}([^\r\n]*)"


def _strip_quotes(rest: Column) -> Column:
    return F.regexp_replace(trimmed(rest), r'(?s)\A"(.*)"\z', "$1")


def text_setting(policy: Column | str, name: str) -> Column:
    """Return the value of the first ``name:`` line at any indentation, or null if it is missing or empty."""
    return null_if_empty(
        _strip_quotes(F.regexp_extract(policy, _line_value_pattern(f"{name}:"), 1))
    )


def number_setting(policy: Column | str, name: str) -> Column:
    """Parse a setting as a double, returning null unless it is an unsigned integer or decimal."""
    return F.regexp_extract(
        text_setting(policy, name), r"\A[0-9]+(\.[0-9]+)?\z", 0
    ).try_cast("double")


def instructions(policy: Column | str) -> Column:
    """Extract a policy's business rules from its non-blank list items."""
    items = F.regexp_extract_all(policy, F.lit(_line_value_pattern("- ")), 1)
    return F.filter(F.transform(items, _strip_quotes), lambda rule: trimmed(rule) != "")
