"""Group failed-run messages and failed-review findings into recurring causes.

Messages are first reduced to templates by masking variable tokens. Each template is then classified using the
headings of manually labelled failure notes. A small set of regex patterns provides hints for messages with few or
no labelled examples. Templates that match neither are clustered by structure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import (
    first_matching_case,
    bind_once,
    named,
    named_struct,
)
from runaudit.functions.text import trimmed
from runaudit.operators import headings
from runaudit.operators.relational import (
    with_pushdown_barrier,
    lookup_join,
    top_per_key,
    union_all,
)
from runaudit.operators.reviews import get_latest_calls, with_sections
from runaudit.session import materialize

# Lowercase English and Korean keyword patterns for each cause, by origin (run message or review finding).
CAUSE_PATTERNS = {
    "run": {
        "out_of_memory": r"out ?of ?memory|\boom\b|heap space|메모리",
        "disk_full": r"\bdisk\b|no space left|디스크|공간",
        "permission_denied": r"no right to|permission|denied|forbidden|not authori[sz]ed|권한",
        "quota_exhausted": r"quota|rate limit|too many requests|할당량|한도",
        "timed_out": r"timed? ?out|without progress|deadline|시간 ?초과",
        "node_lost": r"lost (?:contact|connection|node|executor|worker)|unreachable|preempted|연결.{0,3}끊",
        "write_conflict": r"another writer|concurrent|conflict|\blocked\b|충돌|동시|잠겨",
        "schema_changed": r"column.{0,80}(?:missing|not found)|schema (?:change|mismatch)|스키마.{0,3}변경|컬럼",
        "input_unavailable": r"isn't there|no such file|not found|does not exist|can(?:'|no)t open|열 수 없|찾을 수 없",
        "malformed_value": r"as a (?:number|date)|(?:could not|cannot) (?:parse|cast)|malformed|변환|형식",
        "division_by_zero": r"by zero|[0영*] ?으로 나",
    },
    "review": {
        "refunds_not_subtracted": r"minus sign|absolute value|returned money|refund|돌려준 금액|환불|부호|절댓값",
    },
}
# Templates that differ in one word are clustered if that position has at least this many variants, or a wildcard.
MIN_TEMPLATE_VARIANTS = 3

_QUOTED = r"""(?<!\w)(?:'[^'\n]*'|"[^"\n]*")"""
_NAME_OR_NUMBER = r"(?<![\w./:-])(?=[a-z.:-]*+[0-9_/])[\w./:-]++"
_STACK_FRAME = r"\R[ \t]++(?:at|in|file) .*"


def extract_template(message: Column | str) -> Column:
    """Lowercase a message, strip stack frames, and mask quoted strings, numbers, paths and identifiers with ``*``."""
    text = F.regexp_replace(F.lower(trimmed(message)), _STACK_FRAME, "")
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(text, f"{_QUOTED}|{_NAME_OR_NUMBER}", "*"), r"(?U)\s+", " "
        )
    )


def extract_failure_messages(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ``message`` of each unsuccessful run and the finding of each run whose latest review verdict is FAIL."""
    run_columns = ["run_id", "job_id", "end_time"]
    failed_reviews = get_latest_calls(with_sections(calls), "source_run_id").filter(
        F.col("verdict") == "FAIL"
    )
    findings = runs.join(
        failed_reviews.select(*named(run_id="source_run_id", message="finding")),
        "run_id",
    )
    messages = union_all(
        [
            runs.filter(~F.col("succeeded")).select(
                *run_columns, *named(origin=F.lit("run"), message="state_message")
            ),
            findings.select(*run_columns, F.lit("review").alias("origin"), "message"),
        ]
    )
    return messages.fillna({"message": ""})


def _cluster_templates(templates: DataFrame) -> DataFrame:
    """Assign a common ``family`` to templates that differ in one word, if that position has enough variants or a wildcard.

    Templates are grouped on a leave-one-out hash of their words, which avoids pairwise comparisons.
    """

    def leave_one_out_hashes(hashes: Column) -> Column:
        combined = F.aggregate(
            hashes,
            F.lit(0).cast("bigint"),
            lambda acc, word_hash: acc.bitwiseXOR(word_hash),
        )
        return bind_once(
            combined,
            lambda full_hash: F.transform(
                hashes, lambda word_hash: full_hash.bitwiseXOR(word_hash)
            ),
        )

    words = F.split("template", " ")
    slot = F.col("slot")
    context_hashes = bind_once(
        F.transform(words, lambda word, index: F.xxhash64(index, word)),
        leave_one_out_hashes,
    )
    slots = templates.filter(F.size(words) > 2).select(
        "template", F.posexplode(context_hashes).alias("slot", "others")
    )
    is_variable = (F.count("*") >= MIN_TEMPLATE_VARIANTS) | F.bool_or(
        F.get(words, slot) == "*"
    )
    clusters = (
        slots.groupBy("slot", "others")
        .agg(*named(count=F.count("*"), varies=is_variable))
        .filter("varies")
    )
    best_matches = top_per_key(
        lookup_join(slots, clusters, ["slot", "others"], "inner"),
        ["template"],
        [F.desc("count"), slot.asc()],
    )
    masked_words = F.transform(
        words, lambda word, index: F.when(index == slot, "*").otherwise(word)
    )
    return best_matches.select(
        "template", F.array_join(masked_words, " ").alias("family")
    )


def _match_cause() -> Column:
    """Return the cause for the template's origin whose pattern matches the most characters, or null if none match."""

    def matched_length(origin: str, pattern: str) -> Column:
        unmatched_text = F.regexp_replace("template", pattern, "")
        return F.when(
            F.col("origin") == origin, F.length("template") - F.length(unmatched_text)
        ).otherwise(0)

    candidates = (
        named_struct(covered=matched_length(origin, pattern), cause=F.lit(cause))
        for origin, causes in CAUSE_PATTERNS.items()
        for cause, pattern in causes.items()
    )
    return bind_once(
        F.greatest(*candidates), lambda best: F.when(best["covered"] > 0, best["cause"])
    )


def with_origin_and_template(notes: DataFrame) -> DataFrame:
    """Add ``origin`` and ``template`` columns to failure notes."""
    origin = F.when(F.isnull("call_id"), "run").otherwise("review")
    return notes.withColumns(
        {
            "origin": origin,
            "template": F.coalesce(extract_template("message"), F.lit("")),
        }
    )


def _filter_labelled_notes(notes: DataFrame) -> DataFrame:
    templated_notes = with_origin_and_template(notes).withColumn(
        "heading", trimmed("filed_under")
    )
    return templated_notes.filter((F.col("heading") != "") & (F.col("template") != ""))


def _infer_cause_headings(templates: DataFrame, labelled_notes: DataFrame) -> DataFrame:
    """Label each pattern-matched template with the majority heading of notes matching its cause, defaulting to the cause name."""
    counts_by_cause = (
        labelled_notes.groupBy(_match_cause().alias("cue"), "heading")
        .count()
        .groupBy("cue")
    )
    majority_heading = F.when(
        2 * F.max("count") > F.sum("count"), F.max_by("heading", "count")
    ).alias("heading")
    matched_templates = with_pushdown_barrier(templates, cue=_match_cause()).filter(
        F.isnotnull("cue")
    )
    return lookup_join(
        matched_templates, counts_by_cause.agg(majority_heading), "cue"
    ).withColumn("heading", F.coalesce("heading", "cue"))


def with_heading(notes: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each note's ``heading`` as predicted from the labelled ``examples``, or null if there is no prediction."""
    templated_notes = materialize(with_origin_and_template(notes))
    predictions = headings.predict(
        templated_notes.select("origin", "template").distinct(),
        _filter_labelled_notes(examples),
    )
    return lookup_join(templated_notes, predictions, ["origin", "template"]).drop(
        "origin", "template"
    )


def with_cause(messages: DataFrame, notes: DataFrame) -> DataFrame:
    """Add each message's ``wording``, ``language`` and ``cause``. Empty messages get the cause ``unexplained``."""
    templated_messages = materialize(
        messages.withColumn("template", extract_template("message"))
    )
    templates = materialize(templated_messages.select("origin", "template").distinct())
    labelled_notes = _filter_labelled_notes(notes)
    predictions = headings.predict(
        templates, labelled_notes, _infer_cause_headings(templates, labelled_notes)
    )
    classified = templates.join(predictions, ["origin", "template"], "left")
    canonical_template = F.coalesce("family", "template")
    cause_lookup = classified.join(
        _cluster_templates(templates.select("template").distinct()), "template", "left"
    ).select(
        "origin",
        "template",
        *named(
            wording=canonical_template,
            language=first_matching_case(
                ko=canonical_template.rlike(r"\p{IsHangul}"),
                en=canonical_template.rlike("[a-z]"),
            ),
            cause=F.when(F.col("template") == "", "unexplained").otherwise(
                F.coalesce("heading", canonical_template)
            ),
        ),
    )
    return lookup_join(templated_messages, cause_lookup, ["origin", "template"]).drop(
        "template"
    )


def summarize_causes(failures: DataFrame) -> DataFrame:
    """Return one row per cause with failure and job counts, first and last seen times, and the most common wording."""
    totals = failures.groupBy("cause").agg(
        *named(
            failed_runs=F.count_if(F.col("origin") == "run"),
            failed_reviews=F.count_if(F.col("origin") == "review"),
            jobs=F.count_distinct("job_id"),
            first_seen=F.min(F.when(F.unix_micros("end_time") > 0, F.col("end_time"))),
            last_seen=F.max("end_time"),
        )
    )
    wording_stats = (
        failures.groupBy("cause", "wording", "language")
        .count()
        .groupBy("cause")
        .agg(
            *named(
                wordings=F.count("*"),
                languages=F.array_join(F.sort_array(F.collect_set("language")), ","),
                typical_wording=F.max_by("wording", F.struct("count", "wording")),
            )
        )
    )
    return totals.join(wording_stats, "cause")
