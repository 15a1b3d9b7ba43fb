"""Parse and validate policy files, route jobs to policies, and detect policy drift in stored reports."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import settings
from runaudit.functions.columns import (
    first_matching_case,
    is_true,
    named,
    compact_array,
    named_struct,
)
from runaudit.functions.scoring import DEFAULT_THRESHOLDS, Thresholds
from runaudit.functions.text import base64_text, sha256_hex, split_lines, trimmed
from runaudit.operators.durations import DEFAULT_RULE, BaselineRule
from runaudit.operators.relational import (
    with_pushdown_barrier,
    lookup_join,
    top_per_key,
)
from runaudit.operators.snapshots import is_readable

POLICY_FOLDER = "/policies/"
CURRENT = "current"

# The ways a policy can match a job, highest priority first.
ROUTES = ("explicit", "name", "tag", "owner", "workload")

THRESHOLD_SETTINGS = tuple(field.name for field in fields(Thresholds))
BASELINE_SETTINGS = ("baseline_runs", "min_history")


@dataclass(frozen=True)
class Policy:
    """Policy settings, as values from one file or as per-row columns. The defaults represent an unreadable file."""

    version: str | Column | None = None
    hash: str | Column | None = None
    text: str | Column | None = None
    instructions: tuple[str, ...] | Column = ()
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    baseline: BaselineRule = DEFAULT_RULE
    problem: str | None = "unreadable"


def _validation_error() -> Column:
    critical = F.col("critical")
    high = F.col("high")
    medium = F.col("medium")
    return first_matching_case(
        unreadable=F.isnull("policy_snapshot"),
        bad_version=~is_true(settings.is_valid_version("policy_version")),
        bad_threshold=~is_true(F.col("min_completeness") <= 1)
        | F.isnull("max_freshness_days"),
        bad_boundaries=~is_true((critical > high) & (high > medium)),
        no_instructions=F.size("instructions") == 0,
    )


def parse(files: DataFrame) -> DataFrame:
    """Parse each policy file into its text, hash, settings, instructions and first validation error (``problem``)."""
    policy_name = F.regexp_extract(
        "source_path", rf"\A{POLICY_FOLDER}([^/]+)\.yml\z", 1
    )
    policy_files = files.filter(
        F.col("source_path").startswith(POLICY_FOLDER) & (policy_name != "")
    )
    decoded = with_pushdown_barrier(
        policy_files,
        policy_snapshot=F.when(is_readable(), base64_text("content_base64")),
    )
    text = F.col("policy_snapshot")
    policy_columns = named(
        policy_name=policy_name,
        policy_snapshot=text,
        policy_hash=sha256_hex(text),
        policy_version=settings.text_setting(text, "version"),
        instructions=settings.instructions(text),
        **{
            key: settings.number_setting(text, key)
            for key in THRESHOLD_SETTINGS + BASELINE_SETTINGS
        },
        **{
            f"match_{route}": settings.text_setting(text, f"match_{route}")
            for route in ROUTES[1:]
        },
    )
    return decoded.select(*policy_columns).withColumn("problem", _validation_error())


def load(files: DataFrame, name: str = CURRENT) -> Policy:
    """Load a single policy file by name, using defaults for missing numeric settings."""
    row = parse(
        files.filter(
            (F.col("source_path") == f"{POLICY_FOLDER}{name}.yml") & is_readable()
        )
    ).first()
    if row is None:
        return Policy()
    return Policy(
        version=row.policy_version,
        hash=row.policy_hash,
        text=row.policy_snapshot,
        instructions=tuple(row.instructions),
        thresholds=Thresholds(
            **{key: row[key] for key in THRESHOLD_SETTINGS if row[key] is not None}
        ),
        baseline=BaselineRule(
            **{key: int(row[key]) for key in BASELINE_SETTINGS if (row[key] or 0) >= 1}
        ),
        problem=row.problem,
    )


def _thresholds_from_columns(prefix: str) -> Thresholds:
    defaults = {
        name: F.lit(getattr(DEFAULT_THRESHOLDS, name)) for name in THRESHOLD_SETTINGS
    }
    return Thresholds(
        **{
            name: F.coalesce(prefix + name, default)
            for name, default in defaults.items()
        }
    )


def with_job_thresholds(
    runs: DataFrame, watched_jobs: DataFrame, policies: DataFrame
) -> tuple[DataFrame, Thresholds]:
    """Return the runs of watched jobs with their ``policy_version``, and that version's thresholds as columns."""
    thresholds_by_version = policies.select(
        F.col("policy_name").alias("policy_version"), *THRESHOLD_SETTINGS
    )
    thresholds_by_job = lookup_join(
        watched_jobs.select("job_id", "policy_version"),
        thresholds_by_version,
        "policy_version",
    )
    return lookup_join(
        runs, thresholds_by_job, "job_id", "inner"
    ), _thresholds_from_columns("")


def _explode_route_keys(**keys_by_route: Column) -> Column:
    """Explode each route's key array into one row per ``level`` and ``key``."""

    def tag_with_level(route: str) -> Column:
        return F.transform(
            compact_array(keys_by_route[route]),
            lambda key: named_struct(level=F.lit(ROUTES.index(route)), key=key),
        )

    return F.inline(F.concat(*map(tag_with_level, keys_by_route)))


def route(
    catalog: DataFrame, watched_jobs: DataFrame, policies: DataFrame
) -> DataFrame:
    """Assign each job a policy by its highest-priority matching route. Multiple candidates indicate a conflict.

    The number of policies grows with the number of teams, so both sides are exploded into join keys for an
    equi-join instead of a cross join. A job name yields one prefix for each prefix length used by the rules.
    """
    routable_policies = policies.filter(
        (F.col("policy_name") != CURRENT) & F.isnotnull("policy_snapshot")
    )
    policy_keys = {route: F.array(F.lower(f"match_{route}")) for route in ROUTES[1:]}
    rules = routable_policies.select(
        "policy_name",
        _explode_route_keys(explicit=F.array("policy_name"), **policy_keys),
    )
    rules = rules.groupBy("level", "key").agg(
        *named(policy_name=F.min("policy_name"), candidates=F.count("*"))
    )

    prefix_lengths = routable_policies.agg(
        F.collect_set(F.length(F.lower("match_name")))
    ).scalar()
    overrides = watched_jobs.filter(
        F.col("policy_version") != settings.DEFAULT_VERSION
    ).select("job_id", "policy_version")
    jobs = with_pushdown_barrier(
        catalog.join(overrides, "job_id", "left"),
        name=F.lower(trimmed("job_name")),
        lengths=prefix_lengths,
    )
    job_keys = _explode_route_keys(
        explicit=F.array("policy_version"),
        name=F.array_distinct(
            F.transform("lengths", lambda length: F.left(F.col("name"), length))
        ),
        tag=F.array_distinct(F.transform("tags", lambda tag: F.lower(tag))),
        owner=F.array(F.lower("owner")),
        workload=F.array(F.lower("workload")),
    )
    matches = lookup_join(
        jobs.select("job_id", job_keys), rules, ["level", "key"], "inner"
    )
    matches_by_level = matches.groupBy("job_id", "level").agg(
        *named(policy_name=F.min("policy_name"), candidates=F.sum("candidates"))
    )
    best_matches = top_per_key(matches_by_level, ["job_id"], [F.asc("level")])
    route_name = F.get(F.lit(list(ROUTES)), "level").alias("route")
    routed = catalog.join(best_matches, "job_id", "left").select(
        "job_id", route_name, "policy_name", "candidates"
    )
    return routed.fillna({"route": "fallback", "policy_name": CURRENT, "candidates": 0})


def with_routed_policy(
    requests: DataFrame,
    catalog: DataFrame,
    watched_jobs: DataFrame,
    policies: DataFrame,
) -> tuple[DataFrame, Policy]:
    """Return the requests with their job's routed ``policy_name`` and ``policy``, and that policy as columns."""
    jobs = (
        requests.select(F.col("source_job_id").alias("job_id"))
        .distinct()
        .join(catalog, "job_id", "left")
    )
    routed = route(jobs, watched_jobs, policies).select(
        F.col("job_id").alias("source_job_id"), "policy_name"
    )
    policy_struct = F.struct(
        "policy_version",
        "policy_hash",
        "policy_snapshot",
        "instructions",
        *THRESHOLD_SETTINGS,
    )
    policy_by_job = lookup_join(
        routed,
        policies.select("policy_name", policy_struct.alias("policy")),
        "policy_name",
    )
    string_fields = (
        F.col(f"policy.policy_{name}") for name in ("version", "hash", "snapshot")
    )
    policy = Policy(
        *string_fields,
        compact_array("policy.instructions"),
        _thresholds_from_columns("policy."),
        problem=None,
    )
    return lookup_join(requests, policy_by_job, "source_job_id"), policy


def detect_drift(reports: DataFrame, policy: Policy) -> DataFrame:
    """Return the reports whose policy hash differs from that of ``policy``, with the lines added and removed since."""

    def normalize_lines(text: Column | str) -> Column:
        return F.array_remove(
            F.transform(compact_array(split_lines(text)), trimmed), ""
        )

    def subtract_lines(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), "\n")

    outdated = reports.filter(F.col("policy_hash") != F.lit(policy.hash))
    with_lines = outdated.select(
        "*",
        *named(
            now=normalize_lines(F.lit(policy.text or "")),
            then=normalize_lines("policy_snapshot"),
        ),
    )
    return with_lines.select(
        "source_run_id",
        "policy_version",
        *named(
            same_version=is_true(F.col("policy_version") == F.lit(policy.version)),
            added_lines=subtract_lines("now", "then"),
            removed_lines=subtract_lines("then", "now"),
        ),
    )
