"""Incrementally scan all document versions for secrets, processing each distinct text once per rule.

Texts are content-addressed by SHA-256 as *blobs*. A ledger records the rules applied to each blob and their
findings, so later scans only process new content, or existing content for a new or modified rule. Only
built-in Spark expressions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runaudit.llm.frames import bind_once, stored, text, unique_column_name
from runaudit.operators.relational import lookup_join
from runaudit.session import hadoop_path, staging


@dataclass(frozen=True)
class Rule:
    """A Java regex with a minimum length for one capture group. It must not match the empty string.

    Matches are leftmost and non-overlapping. A match that is too short is discarded but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Any edit changes it, so stale findings are never reused."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{6,}+@"),
    Rule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Ledger:
    """An append-only log of scanned blobs, stored in ``folder``.

    Each row is self-contained, so scans are idempotent. A crashed or repeated scan leaves at worst
    a missing or duplicate row, and neither affects later results.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the versions of the applied ``rules`` and their ``findings``."""
        file_system, path = hadoop_path(self.spark, self.folder)
        if not file_system.exists(path):
            return self.spark.range(0).select(
                F.inline(F.lit(None).cast(f"array<struct<{LEDGER_SCHEMA}>>"))
            )
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, versions: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Update the ledger and return ``versions`` with ``text`` replaced by ``spans``.

        The other columns identify a version (e.g. path and revision) and may contain nulls or duplicates.
        Spans are (kind, start, end) in code points, end exclusive, sorted by start and then by rule order.
        Null or empty text has no spans, long text is not truncated, and empty input gives empty output. An existing
        ``spans`` column is overwritten. The ledger stores only offsets, never secret values.
        """
        blob_col = unique_column_name(versions, "blob")
        content_hash = F.unhex(F.sha2(text(), 256))
        metadata = stored(
            versions.withColumn(blob_col, content_hash).drop("text", "spans")
        )
        with staging(self.spark) as stage:
            pending = stage(
                self._pending(
                    metadata.select(F.col(blob_col).alias("blob")).distinct(), rules
                )
            )
            if not pending.isEmpty():
                contents = versions.select(
                    content_hash.alias("blob"), text().alias("text")
                ).dropDuplicates(["blob"])
                # When few blobs are pending, Spark pushes the semi-join down to filter the texts before the shuffle.
                pending_contents = contents.join(pending, "blob", "left_semi").join(
                    pending, "blob"
                )
                _scan_blobs(pending_contents, rules).write.mode("append").parquet(
                    self.folder
                )
        annotated = lookup_join(
            metadata, self._spans(rules).withColumnRenamed("blob", blob_col), blob_col
        )
        return annotated.withColumn(
            "spans", F.coalesce("spans", F.array().cast(SPANS_DDL))
        ).drop(blob_col)

    def _pending(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs that need scanning, with the versions of the ``rules`` not yet applied to them."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        )
        return (
            blobs.join(applied_rules, "blob", "left")
            .select("blob", pending_rules.alias("rules"))
            .filter(F.size("rules") > 0)
        )

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted spans matched by ``rules`` per blob, omitting blobs with no findings."""
        findings = self.entries().select("blob", F.inline("findings"))
        active_findings = findings.withColumn(
            "place", F.array_position(_rule_versions(rules), F.col("rule"))
        ).filter("place > 0")
        kinds = F.lit([rule.kind for rule in rules])
        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
        spans = F.transform(
            sorted_findings,
            lambda span: F.struct(kinds[span.place - 1], span.start, span.end),
        )
        return active_findings.groupBy("blob").agg(spans.cast(SPANS_DDL).alias("spans"))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with its pending ``rules`` and return ledger rows.

    Spark does not expose match offsets, so end offsets are computed as a running sum of gap and match lengths.
    The input is already partitioned by blob, so neither the window nor the aggregation triggers a shuffle.
    """
    matches = blobs.select(
        "blob",
        "rules",
        F.posexplode_outer(F.concat(*map(_relative_matches, rules))).alias(
            "place", "step"
        ),
    )
    cumulative_window = (
        Window.partitionBy("blob", "step.rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum("step.advance").over(cumulative_window)
    )
    finding = F.struct(
        "step.rule", (F.col("end") - F.col("step.length")).alias("start"), "end"
    )
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("step.valid"), finding)).alias("findings")
    )


def _relative_matches(rule: Rule) -> Column:
    """Return the length, end offset relative to the previous match's end, and validity of each match of a pending rule."""
    pattern = F.lit(rule.pattern)

    def to_match_struct(parts: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            (F.length(parts.gap) + F.length(parts.match)).alias("advance"),
            F.length(parts.match).alias("length"),
            (F.length(parts.value) >= rule.min_length).alias("valid"),
        )

    def compute_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        values = (
            F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        parts = F.arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(parts, to_match_struct))

    match_offsets = F.when(
        F.array_contains("rules", rule.version),
        bind_once(F.regexp_extract_all("text", pattern, 0), compute_offsets),
    )
    return F.coalesce(match_offsets, F.array())
