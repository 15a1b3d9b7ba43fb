"""Apply edits to the watched-job registry in bulk, with the same result as applying them sequentially.

An edit's validity depends on the preceding state, but no loop is needed: a registered job stays registered,
and a job the service cannot access can only go from enabled to paused. All of a job's edits can therefore
be validated against just two state transitions: its first registration and its first pause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import utc_date
from runaudit.functions.columns import first_matching_case, is_true, named, named_struct
from runaudit.functions.settings import DEFAULT_VERSION, is_valid_version
from runaudit.functions.text import truncate, null_if_empty, deterministic_id, trimmed
from runaudit.operators.ordered import (
    as_of_join,
    last_non_null,
    with_row_number,
    with_preceding,
)
from runaudit.operators.registry import job_display_name
from runaudit.operators.relational import lookup_join, top_n, union_all
from runaudit.session import materialize

EDIT_ORDER = ("received_at", "request_id")

# Default actor for edits with no user identity, and the maximum length of the actor field.
ANONYMOUS_ACTOR = "app-service-principal"
MAX_ACTOR_CHARS = 255


def _edit_sort_key() -> Column:
    return F.struct(*EDIT_ORDER)


def _is_registration() -> Column:
    return F.col("kind") == "register"


def extract_edits(console: DataFrame) -> DataFrame:
    """Return one row per registration or update, with the requested ``set_enabled`` and ``set_version``."""
    is_registration = _is_registration()
    actor = F.coalesce(
        null_if_empty("email"), null_if_empty("user_name"), F.lit(ANONYMOUS_ACTOR)
    )
    edits = console.filter(F.col("kind").isin("register", "update")).select(
        "request_id",
        "received_at",
        "kind",
        "job_id",
        *named(
            set_enabled=F.when(is_registration, True).otherwise(F.col("enabled")),
            set_version=F.coalesce(
                trimmed("policy_version"), F.when(is_registration, DEFAULT_VERSION)
            ),
            actor=truncate(actor, MAX_ACTOR_CHARS),
            day=utc_date("received_at"),
        ),
    )
    return edits.distinct()


def validate_edits(
    edits: DataFrame, watched: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each edit's rejection ``reason`` (null if accepted) and its job's stored state."""
    is_registration = _is_registration()
    sort_key = _edit_sort_key()
    invalid_id = ~is_true(F.col("job_id") > 0)
    invalid_version = is_true(~is_valid_version("set_version"))
    transitions = edits.groupBy("job_id").agg(
        F.min(F.when(is_registration & ~invalid_id & ~invalid_version, sort_key)).alias(
            "first_registration"
        ),
        F.min(F.when(~F.col("set_enabled") & ~invalid_version, sort_key)).alias(
            "first_pause"
        ),
    )
    stored_state = watched.select(
        "job_id", *named(stored_enabled="enabled", stored_version="policy_version")
    )
    accessible_jobs = catalog.select("job_id", job_display_name().alias("catalog_name"))
    jobs = transitions.join(stored_state, "job_id", "left").join(
        accessible_jobs, "job_id", "left"
    )

    is_inaccessible = F.isnull("catalog_name")
    is_watched = F.isnotnull("stored_enabled") | (
        ~is_inaccessible & is_true(F.col("first_registration") < sort_key)
    )
    stays_enabled = F.coalesce(
        "set_enabled",
        F.col("stored_enabled") & ~is_true(F.col("first_pause") < sort_key),
    )
    registration_error = first_matching_case(
        bad_job_id=invalid_id, bad_version=invalid_version, no_access=is_inaccessible
    )
    update_error = first_matching_case(
        empty_update=F.isnull("set_enabled") & F.isnull("set_version"),
        not_watched=~is_watched,
        bad_version=invalid_version,
        no_access=is_inaccessible & stays_enabled,
    )
    reason = F.when(is_registration, registration_error).otherwise(update_error)
    return (
        lookup_join(edits, jobs, "job_id")
        .withColumn("reason", reason)
        .drop("first_registration", "first_pause")
    )


def filter_accepted(validated_edits: DataFrame) -> DataFrame:
    """Return the edits that passed validation."""
    return validated_edits.filter(F.isnull("reason")).drop("reason")


def filter_rejected(validated_edits: DataFrame) -> DataFrame:
    """Return the edits that failed validation, each with its rejection reason."""
    return validated_edits.filter(F.isnotnull("reason")).select(
        "request_id", "kind", "job_id", "reason", "day"
    )


def with_states(edits: DataFrame) -> DataFrame:
    """Add the job's state before (``was_enabled``, ``old_version``) and after each accepted edit."""
    prior_state_df = with_preceding(
        edits,
        ["job_id"],
        EDIT_ORDER,
        was_enabled=last_non_null("set_enabled"),
        old_version=last_non_null("set_version"),
    )
    before = {
        "was_enabled": F.coalesce("was_enabled", "stored_enabled"),
        "old_version": F.coalesce("old_version", "stored_version"),
    }
    after = {
        "enabled": F.coalesce("set_enabled", before["was_enabled"]),
        "policy_version": F.coalesce("set_version", before["old_version"]),
    }
    return prior_state_df.withColumns(before | after)


def build_audit_events(edits: DataFrame) -> DataFrame:
    """Build one event per accepted edit. Updates that don't toggle ``enabled`` are policy updates, even no-ops."""
    is_registration = _is_registration()
    enabled = F.col("enabled")
    was_enabled = F.col("was_enabled")
    action = first_matching_case(
        REGISTERED=is_registration,
        ACTIVATED=enabled & ~was_enabled,
        PAUSED=was_enabled & ~enabled,
    )
    details = named_struct(
        job_name=F.when(is_registration, F.col("catalog_name")),
        policy_version="policy_version",
        enabled=F.when(~is_registration, enabled),
    )
    return with_states(edits).select(
        "request_id",
        "job_id",
        "actor",
        "day",
        *named(
            event_id=deterministic_id(F.lit("registry edit"), "request_id"),
            action=action.otherwise("POLICY_UPDATED"),
            details_json=F.to_json(details),
            event_time="received_at",
        ),
    )


def with_details(events: DataFrame) -> DataFrame:
    """Parse each stored event's ``details_json`` into columns. Malformed JSON is treated as empty."""
    details = F.from_json(
        "details_json", "job_name string, policy_version string, enabled boolean"
    )
    return events.withColumns(
        {
            "job_name": details["job_name"],
            "policy_version": details["policy_version"],
            "enabled": F.when(F.col("action") == "REGISTERED", True).otherwise(
                details["enabled"]
            ),
        }
    )


def get_latest_events(events: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest stored events with their parsed details."""
    return with_details(top_n(events, ("event_time", "request_id"), limit))


def build_registry_updates(edits: DataFrame, watched: DataFrame) -> DataFrame:
    """Return the registry row of each edited job after applying all of its accepted edits."""
    sort_key = _edit_sort_key()

    def get_latest_non_null(column: str) -> Column:
        return F.max_by(column, F.when(F.isnotnull(column), sort_key))

    net_changes = edits.groupBy("job_id").agg(
        *named(
            new_enabled=get_latest_non_null("set_enabled"),
            new_version=get_latest_non_null("set_version"),
            new_name=F.max(F.when(_is_registration(), F.col("catalog_name"))),
            first_actor=F.min_by("actor", sort_key),
            first_at=F.min("received_at"),
            last_at=F.max("received_at"),
        )
    )
    enabled = F.coalesce("new_enabled", "enabled")
    return net_changes.join(watched, "job_id", "left").select(
        *named(
            job_id="job_id",
            job_name=F.coalesce("new_name", "job_name"),
            enabled=enabled,
            status=F.when(enabled, "ACTIVE").otherwise("PAUSED"),
            policy_version=F.coalesce("new_version", "policy_version"),
            output_table_overrides="output_table_overrides",
            added_by=F.when(F.isnull("added_at"), F.col("first_actor")).otherwise(
                F.col("added_by")
            ),
            added_at=F.coalesce("added_at", "first_at"),
            updated_at="last_at",
        )
    )


def build_assignment_history(edits: DataFrame, watched: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each job's ``enabled`` flag and policy, one row per validity interval."""
    state_columns = ["job_id", "enabled", "policy_version"]
    is_noop = (F.col("enabled") == F.col("was_enabled")) & (
        F.col("policy_version") == F.col("old_version")
    )
    changes = with_states(edits).filter(~is_true(is_noop))
    interval_starts = union_all(
        [
            watched.select(
                *state_columns,
                F.col("updated_at").alias("valid_from"),
                F.lit(False).alias("edited"),
            ),
            changes.select(
                *state_columns,
                F.col("received_at").alias("valid_from"),
                F.lit(True).alias("edited"),
                "request_id",
            ),
        ]
    )
    numbered = with_row_number(
        materialize(interval_starts),
        ["edited", "valid_from", "request_id"],
        ["job_id"],
        "stretch_no",
    )
    intervals = materialize(
        numbered.withColumn("stretch_no", F.col("stretch_no").cast("int"))
    )
    interval_ends = intervals.select(
        "job_id", *named(stretch_no=F.col("stretch_no") - 1, valid_to="valid_from")
    )
    return intervals.join(interval_ends, ["job_id", "stretch_no"], "left").drop(
        "edited", "request_id"
    )


def with_state_at_run_end(
    runs: DataFrame, edits: DataFrame, watched: DataFrame
) -> DataFrame:
    """Return each run with its job's ``enabled`` flag and policy as of the run's end time; null if unwatched."""
    runs_with_edits = as_of_join(
        runs.select("run_id", "job_id", "end_time"),
        edits,
        ["job_id"],
        ("end_time", "run_id"),
        EDIT_ORDER,
        set_enabled=last_non_null("set_enabled"),
        set_version=last_non_null("set_version"),
    )
    return lookup_join(runs_with_edits, watched, "job_id").select(
        "run_id",
        "job_id",
        F.coalesce("set_enabled", "enabled").alias("enabled"),
        F.coalesce("set_version", "policy_version").alias("policy_version"),
    )
