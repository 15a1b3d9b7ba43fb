"""JSON serialization and strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Writer options. Spark's defaults would truncate timestamps to milliseconds and omit null fields.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def preserve_json_null(value: Column) -> Column:
    """Wrap a field so that ``to_json`` writes it even when null, while still omitting other null fields."""
    return F.coalesce(value.cast("variant"), F.parse_json(F.lit("null")))


def parse_json_document(text: Column | str, ddl_type: str) -> Column:
    """Parse JSON into a struct of ``value``, ``whole`` (true if the text is one complete value) and ``damaged``.

    The corrupt-record field ``damaged`` is non-null on a type mismatch; ``value`` then holds the partial result.
    """
    # Spark's parser ignores trailing content. To reject it, require the text to parse as a single value inside
    # both an object and an array: no trailing content is valid in both contexts.
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}'))
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.from_json(
        F.when(is_single_value, wrapped),
        f"value {ddl_type}, whole boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )
