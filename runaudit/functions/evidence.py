"""Build and parse report evidence: a JSON array of items, each recording an observation and its source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.columns import is_true, bind_once, named_struct
from runaudit.functions.documents import parse_json_document

# Possible values of an item's ``source`` field.
SOURCE_RUN = "jobs_api"
SOURCE_CHECK = "quality_metrics"
SOURCE_MODEL_ERROR = "llm"
SOURCE_REVIEW = "semantic_policy"

_FIELD_TYPES = {
    "source": "string",
    "metric": "string",
    "value": "variant",
    "threshold": "double",
    "passed": "boolean",
    "finding": "string",
}
# Spark parses a mistyped number or boolean as null but coerces anything to string, so read strings as variants.
_STORED_ITEMS_DDL = """array<struct<
    source: variant, metric: variant, value: variant, threshold: double, passed: boolean, finding: variant
>>"""


def build_item(**fields: Column | str | float | bool) -> Column:
    """Build an evidence item. ``value`` may be a string or a number; omitted fields are not serialized."""
    return named_struct(
        **{
            name: F.lit(fields.get(name)).cast(data_type)
            for name, data_type in _FIELD_TYPES.items()
        }
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_double(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _parse_item(raw: Column, index: Column) -> Column:
    return named_struct(
        position=index + 1,
        source=_variant_to_string(raw["source"]),
        metric=_variant_to_string(raw["metric"]),
        number_value=_variant_to_double(raw["value"]),
        text_value=_variant_to_string(raw["value"]),
        threshold=raw["threshold"],
        passed=raw["passed"],
        finding=_variant_to_string(raw["finding"]),
    )


def parse_items(evidence_json: Column | str) -> Column:
    """Parse evidence items and add their ``position``. The result is empty unless given a valid array of objects.

    Fields with the wrong JSON type become null, and ``value`` is split into ``number_value`` and
    ``text_value``.
    """

    def extract_items(document: Column) -> Column:
        is_valid = document["whole"] & F.forall(document["value"], F.isnotnull)
        return F.when(is_valid, F.transform(document["value"], _parse_item))

    return F.coalesce(
        bind_once(parse_json_document(evidence_json, _STORED_ITEMS_DDL), extract_items),
        F.array(),
    )


def is_check(entry: Column) -> Column:
    """Return whether an item is the result of a quality check or the source code review."""
    return is_true(entry["source"].isin(SOURCE_CHECK, SOURCE_REVIEW))


def filter_visible(items: Column | str) -> Column:
    """Return the user-visible items by filtering out model errors."""
    return F.filter(
        items, lambda entry: ~entry["source"].eqNullSafe(SOURCE_MODEL_ERROR)
    )
