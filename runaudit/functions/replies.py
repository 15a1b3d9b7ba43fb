"""Parse the tagged sections of a model's review."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.text import truncate, trimmed

# Tags that the model is prompted to wrap around its verdict, finding and patch.
VERDICT_TAG = "SEMANTIC_VERDICT"
FINDING_TAG = "SEMANTIC_FINDING"
DIFF_TAG = "DIFF"

MAX_FINDING_CHARS = 2_000
FENCE = "```"


def extract_section(reply: Column, tag: str) -> Column:
    """Extract the trimmed text between the first opening and closing tags, or null if missing or out of order."""
    open_tag = f"<{tag}>"
    open_pos = F.instr(reply, open_tag)
    close_pos = F.instr(reply, f"</{tag}>")
    start = open_pos + len(open_tag)
    return F.when(
        (open_pos > 0) & (close_pos > open_pos),
        trimmed(F.substr(reply, start, close_pos - start)),
    )


def verdict(reply: Column) -> Column:
    """Return the uppercased verdict without validating it, or UNKNOWN if the reply has none."""
    return F.coalesce(F.upper(extract_section(reply, VERDICT_TAG)), F.lit("UNKNOWN"))


def extract_finding(reply: Column) -> Column:
    """Extract the finding, truncated to the report's length limit, or an empty string if there is none."""
    return F.coalesce(
        truncate(extract_section(reply, FINDING_TAG), MAX_FINDING_CHARS), F.lit("")
    )


def suggested_diff(reply: Column) -> Column:
    """Extract the suggested patch without its Markdown code fence, or an empty string if there is none."""
    # Skip the opening fence line, then capture up to the last fence, or to the end if the block is unclosed.
    fence_pattern = rf"(?s)\A{FENCE}[^\n]*+\n?+(?:(.*){FENCE}.*|(.*))"
    return F.coalesce(
        trimmed(
            F.regexp_replace(extract_section(reply, DIFF_TAG), fence_pattern, "$1$2")
        ),
        F.lit(""),
    )
