"""String expressions that keep Unicode handling consistent across the library."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null so that ``coalesce`` can fall back to a default."""
    return F.nullif(text, F.lit(""))


def truncate(text: Column | str, max_chars: int | None) -> Column:
    """Truncate a string to ``max_chars`` characters. None means no limit."""
    return as_column(text) if max_chars is None else F.substring(text, 1, max_chars)


def drop_prefix(text: Column, prefix_length: int = 1) -> Column:
    """Remove the first ``prefix_length`` characters."""
    return F.substr(text, F.lit(prefix_length + 1))


def split_lines(text: Column | str) -> Column:
    """Split a string on CRLF, LF or CR, keeping empty lines."""
    return F.split(text, "\r\n|\n|\r")


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_base64(content: Column | str) -> Column:
    """Return whether the content is padded base64. Spark's decoder alone would also accept truncated input."""
    # List the characters explicitly: Java matches such a class with one table lookup, but checks ranges one by one.
    alphabet = f"[{string.ascii_letters}{string.digits}+/]"
    return (F.octet_length(content) % 4 == 0) & fully_matches(
        content, alphabet + "*={0,2}"
    )


def base64_text(content: Column | str) -> Column:
    """Decode base64 content as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.unbase64(content).cast("string"))


def sha256_hex(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a UTF-8 string."""
    return F.sha2(text, 256)


def deterministic_id(*parts: Column | str) -> Column:
    """Hash the parts into a UUID-formatted id, so that retries produce the same id."""
    digest = sha256_hex(F.concat_ws("|", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
