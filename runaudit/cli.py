"""The command line: one command per job, each on a folder of delivered tables and a warehouse."""

from __future__ import annotations

import inspect
import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from runaudit.functions.messages import DEFAULT_LOCALE, LOCALES, SCENARIOS
from runaudit.functions.scoring import Thresholds
from runaudit.jobs import (
    analyzer,
    asking,
    ingestion,
    installer,
    lifetime_value,
    publishing,
    registration,
    table_audit,
    watcher,
)
from runaudit.jobs.analyzer import Analyzer
from runaudit.jobs.console import find_reports, job_overview
from runaudit.jobs.cycle import run_cycle
from runaudit.operators import policies
from runaudit.operators.models import LiveModel, Model, RecordedModel
from runaudit.operators.targets import LIFETIME_VALUES, Target
from runaudit.plans.catalog import queries
from runaudit.session import build_session
from runaudit.sources import tables
from runaudit.sources.endpoints import chat_endpoint
from runaudit.sources.exports import ReportDocuments
from runaudit.sources.lake import Lake
from runaudit.sources.store import Store
from runaudit.streaming import alerts, console, feed, totals
from runaudit.streaming.runner import POLL_INTERVAL

TOKEN_VARIABLE = "RUNAUDIT_MODEL_TOKEN"

# Each streaming job with the tables that it follows.
STREAMS = {
    "audit": (feed.start_audit, tables.JOB_RUNS),
    "requests": (feed.start_requests, tables.JOB_RUNS),
    "lateness": (feed.start_lateness, tables.JOB_RUNS),
    "duration-alerts": (alerts.start_duration_alerts, tables.JOB_RUNS),
    "failure-bursts": (alerts.start_failure_bursts, tables.JOB_RUNS),
    "review-delays": (alerts.start_review_delays, tables.JOB_RUNS, tables.MODEL_CALLS),
    "output-profiles": (totals.start_output_profiles, tables.CUSTOMER_LTV),
    "customer-values": (totals.start_customer_values, tables.CUSTOMER_EVENTS),
    "model-health": (totals.start_model_health, tables.MODEL_CALLS),
    "registry-edits": (console.start_registry_edits, tables.CONSOLE_REQUESTS),
}
_JOB_MODULES = (
    analyzer,
    asking,
    ingestion,
    lifetime_value,
    publishing,
    registration,
    table_audit,
)
STORED_TABLES = {
    member.name: member
    for module in (tables, *_JOB_MODULES, alerts, console, feed, totals)
    for member in vars(module).values()
    if isinstance(member, tables.Table)
}


def _open_store(options: Namespace) -> Store:
    return installer.open_schema(
        Lake(build_session(), options.data), options.warehouse, options.schema
    )


def _build_model(store: Store, options: Namespace) -> Model:
    if options.model_url is None:
        return RecordedModel(store.read(tables.MODEL_CALLS))
    complete = chat_endpoint(
        options.model_url, options.model_name, os.environ.get(TOKEN_VARIABLE)
    )
    return LiveModel(complete, options.model_name, options.concurrency)


def _load_policy(store: Store, options: Namespace) -> policies.Policy:
    policy = policies.load(store.read(tables.WORKSPACE_FILES), options.policy)
    if policy.problem:
        raise ValueError(
            f"The policy {options.policy!r} can't be used: {policy.problem}"
        )
    return policy


def _build_analyzer(store: Store, options: Namespace) -> Analyzer:
    if options.routed:
        return Analyzer(None, _build_model(store, options), target=options.target)
    policy = _load_policy(store, options)
    return Analyzer(
        policy, _build_model(store, options), policy.thresholds, options.target
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def install(options: Namespace) -> None:
    """Create the tables that are absent and store the starter jobs, settings and valid policies."""
    store = _open_store(options)
    installer.install(
        store,
        installer.select_starter_jobs(store.read(tables.JOB_CATALOG)),
        options.now,
        options.locale,
    )
    installer.store_policies(
        store, policies.parse(store.read(tables.WORKSPACE_FILES)), options.now
    )


def ingest(options: Namespace) -> None:
    """Load a folder of exported run records, setting broken lines aside."""
    ingestion.ingest_runs(_open_store(options), options.folder)


def ingest_code(options: Namespace) -> None:
    """Load task sources and policies from a folder of plain files, such as a checkout."""
    ingestion.ingest_code(_open_store(options), options.folder)


def watch(options: Namespace) -> None:
    """Queue the new runs of watched jobs."""
    watcher.poll_once(_open_store(options), options.now, options.analyzer_run_id)


def analyze(options: Namespace) -> None:
    """Store a report for every open request."""
    store = _open_store(options)
    _build_analyzer(store, options).analyze(store, options.now)


def cycle(options: Namespace) -> None:
    """Run the watcher and then the analyzer."""
    store = _open_store(options)
    run_cycle(store, _build_analyzer(store, options), options.now)


def catch_up(options: Namespace) -> None:
    """Queue the runs that the watcher missed and those that the console asked to backfill."""
    watcher.enqueue_missed_and_backfill_runs(_open_store(options), options.now)


def repair(options: Namespace) -> None:
    """Complete the requests whose report exists already."""
    watcher.repair_queue(_open_store(options), options.now)


def answer(options: Namespace) -> None:
    """Answer the console's questions about reports."""
    store = _open_store(options)
    _write_or_show(
        asking.answer_questions(store, _build_model(store, options)), options
    )


def export(options: Namespace) -> None:
    """Publish the reports as JSON documents in a new folder."""
    store = _open_store(options)
    ReportDocuments(store.spark, options.folder).publish(store.read(tables.RUN_REPORTS))


def build_ltv(options: Namespace) -> None:
    """Compute customer lifetime values from the delivered transactions and store them under a run's id."""
    store = _open_store(options)
    lifetime_value.build(
        store, store.lake.customer_events, options.run_id, options.scenario
    )


def rerun_ltv(options: Namespace) -> None:
    """Recompute the stored output of all unsuccessful runs."""
    lifetime_value.rerun_unsuccessful(_open_store(options))


def publish(options: Namespace) -> None:
    """Quarantine bad output rows and publish the values of trusted runs."""
    store = _open_store(options)
    publishing.quarantine(store)
    publishing.publish_trusted(store)


def stream(options: Namespace) -> None:
    """Run a streaming job over what has arrived since it last ran."""
    store = _open_store(options)
    start, *followed = STREAMS[options.name]
    arguments = {"every": POLL_INTERVAL if options.follow else None}
    if start is feed.start_audit:
        arguments["current_analyzer"] = lambda: _build_analyzer(store, options)
    elif start is alerts.start_duration_alerts:
        arguments["rule"] = _load_policy(store, options).baseline
    size = options.files_per_batch
    feeds = [
        (
            ingestion.read_run_stream(store, size)
            if table == tables.JOB_RUNS
            else store.lake.stream(table, size)
        )
        for table in followed
    ]
    start(*feeds, store, **arguments).awaitTermination()


def show(options: Namespace) -> None:
    """Show or save a stored table."""
    _write_or_show(_open_store(options).read(STORED_TABLES[options.table]), options)


def superseded(options: Namespace) -> None:
    """List the folders of outdated table copies, which may be expired while no job runs or is to be resumed."""
    store = _open_store(options)
    for table in STORED_TABLES.values():
        for folder in store.superseded(table):
            print(folder)


def jobs(options: Namespace) -> None:
    """Show each watched job's watcher state, queue and reports."""
    _write_or_show(job_overview(_open_store(options)), options)


def report(options: Namespace) -> None:
    """Print the reports of some runs as JSON lines, each with its evidence and stored metrics."""
    for line in (
        find_reports(_open_store(options), options.run_ids).toJSON().toLocalIterator()
    ):
        print(line)


def audit_tables(options: Namespace) -> None:
    """Hold any tables against the quality checks and store their metrics."""
    _write_or_show(
        table_audit.audit_tables(_open_store(options), options.targets, options.now),
        options,
    )


def query(options: Namespace) -> None:
    """Show or save the result of a ready-made query on the delivered tables, or on an installation's."""
    function = queries()[options.name]
    arguments = dict(options.set)
    _, _, *accepted = inspect.signature(function).parameters
    if unknown := sorted(arguments.keys() - set(accepted)):
        raise ValueError(
            f"{options.name} takes {', '.join(accepted) or 'no arguments'}, not {', '.join(unknown)}"
        )
    if "now" in accepted:
        arguments["now"] = options.now
    data = _open_store(options).as_lake() if options.warehouse else options.data
    _write_or_show(function(build_session(), data, **arguments), options)


def _argument(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _target(text: str) -> Target:
    readers = {
        "key": tuple,
        "input_key": tuple,
        "audit_day": date.fromisoformat,
        "thresholds": lambda limits: Thresholds(**limits),
    }
    return Target(
        **{
            name: readers.get(name, str)(value)
            for name, value in json.loads(text).items()
        }
    )


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    data, stored, model, output = (ArgumentParser(add_help=False) for _ in range(4))
    data.add_argument(
        "--data",
        required=True,
        help="folder of the delivered tables, or catalog:<schema>",
    )
    stored.add_argument(
        "--warehouse",
        required=True,
        help="folder in which the service keeps its tables",
    )
    data.add_argument(
        "--schema", default=installer.DEFAULT_SCHEMA, help="name of the installation"
    )
    data.add_argument(
        "--now",
        type=_moment,
        default=datetime.now(timezone.utc),
        help="time to stamp on rows",
    )
    model.add_argument(
        "--policy", default=policies.CURRENT, help="name of the policy file to judge by"
    )
    model.add_argument(
        "--routed",
        action="store_true",
        help="judge each run by the policy routed to its job",
    )
    model.add_argument(
        "--target",
        type=_target,
        default=LIFETIME_VALUES,
        help="table to measure, as JSON",
    )
    model.add_argument(
        "--model-url",
        help=f"chat-completions URL (token in ${TOKEN_VARIABLE}); else replay calls",
    )
    model.add_argument(
        "--model-name", default="default", help="model to ask for at that URL"
    )
    model.add_argument(
        "--concurrency",
        type=int,
        default=LiveModel.concurrency,
        help="model calls in flight",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its start is shown",
    )

    parser = ArgumentParser("runaudit", description="Audit the runs of data jobs.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[[Namespace], None], *groups: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = inspect.getdoc(action)
        command = commands.add_parser(
            name, parents=[data, *groups], help=purpose, description=purpose
        )
        command.set_defaults(action=action)
        return command

    add(install, stored).add_argument(
        "--locale", choices=LOCALES, default=DEFAULT_LOCALE
    )
    add(ingest, stored).add_argument("folder")
    add(ingest_code, stored).add_argument("folder")
    add(watch, stored).add_argument(
        "--analyzer-run-id", type=int, help="platform run that will do the analysis"
    )
    add(analyze, stored, model)
    add(cycle, stored, model)
    add(catch_up, stored)
    add(repair, stored)
    add(answer, stored, model, output)
    add(export, stored).add_argument("folder")
    building = add(build_ltv, stored)
    building.add_argument("run_id", type=int)
    building.add_argument("--scenario", choices=SCENARIOS, default="normal")
    add(rerun_ltv, stored)
    add(publish, stored)
    streaming = add(stream, stored, model)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--follow",
        action="store_true",
        help="keep running, with a batch every two minutes",
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    add(show, stored, output).add_argument("table", choices=sorted(STORED_TABLES))
    add(superseded, stored)
    add(jobs, stored, output)
    add(report, stored).add_argument("run_ids", type=int, nargs="+")
    add(audit_tables, stored, output).add_argument(
        "targets", type=_target, nargs="+", help="each table as JSON"
    )
    asking_for = add(query, output)
    asking_for.add_argument("name", choices=sorted(queries()))
    asking_for.add_argument(
        "--warehouse",
        help="read the tables as the installation in this folder has them",
    )
    asking_for.add_argument(
        "--set", type=_argument, action="append", default=[], metavar="NAME=JSON"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.action(options)
    except ValueError as refusal:
        raise SystemExit(f"{parser.prog}: {refusal}") from refusal
