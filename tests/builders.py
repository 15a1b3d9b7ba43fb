"""Row builders with defaults, so tests only specify the relevant fields. All data is synthetic."""

from __future__ import annotations

import base64
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from runaudit.sources.tables import LAKE_TABLES, Table

START = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)
NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)
SALES_TABLES = (
    Table(
        "orders",
        "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    ),
    Table(
        "lineitem",
        "l_orderkey bigint, l_linenumber int, l_extendedprice double, l_shipdate timestamp",
    ),
    Table("customer", "c_custkey bigint, c_acctbal double"),
)

POLICY = """version: "1.1.0"
quality:
  min_completeness: 0.99
  max_freshness_days: 1
boundaries:
  critical: 80
  high: 60
  medium: 30
instructions:
  - "Money that goes back to a customer lowers that customer's value."
"""
GOOD_CODE = "SELECT\n  customer_id,\n  sum(amount) AS ltv,\n  max(event_date) AS as_of_date\nFROM events\nGROUP BY 1"
BAD_CODE = GOOD_CODE.replace("sum(amount)", "sum(abs(amount))")


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def epoch_ms(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def task(
    path: str | None, task_key: str | None = "main", depends_on: list | None = None
) -> dict:
    return {"task_key": task_key, "source_path": path, "depends_on": depends_on}


def run(
    run_id: int,
    job_id: int = 1,
    end: datetime = START,
    result="SUCCESS",
    scenario=None,
    **overrides,
) -> dict:
    return {
        "run_id": run_id,
        "job_id": job_id,
        "start_ms": epoch_ms(end) - 60_000,
        "end_ms": epoch_ms(end),
        "life_cycle_state": "TERMINATED",
        "result_state": result,
        "parameters": [{"name": "scenario", "value": scenario}] if scenario else None,
        "listed_at": end + timedelta(minutes=2),
        **overrides,
    }


def job(job_id: int, **overrides) -> dict:
    return {"job_id": job_id, "job_name": f"Job number {job_id}", **overrides}


def make_watched_job(job_id: int, enabled: bool = True, **overrides) -> dict:
    return {
        "job_id": job_id,
        "job_name": "old name",
        "enabled": enabled,
        "status": "ACTIVE" if enabled else "PAUSED",
        "policy_version": "1.1.0",
        "added_by": "someone",
        "added_at": timestamp_at(days=-9),
        "updated_at": timestamp_at(days=-8),
        **overrides,
    }


def make_cursor(job_id: int, end: datetime | None, run_id: int) -> dict:
    return {
        "job_id": job_id,
        "last_end_time": end,
        "last_run_id": run_id,
        "last_checked_at": START,
        "status": "OK",
    }


def make_request(
    run_id: int, status: str = "PENDING", job_id: int = 1, **overrides
) -> dict:
    return {
        "source_run_id": run_id,
        "source_job_id": job_id,
        "scenario": "normal",
        "report_locale": "en",
        "status": status,
        "requested_at": START,
        "updated_at": START,
        **overrides,
    }


def make_report(run_id: int, job_id: int = 1, **overrides) -> dict:
    return {
        "report_id": f"report-{run_id}",
        "source_run_id": run_id,
        "source_job_id": job_id,
        "verdict": "PASS",
        "severity": "NONE",
        "score": 0.0,
        "policy_version": "1.1.0",
        "policy_hash": "none",
        "created_at": START,
        **overrides,
    }


def make_source_file(path: str, content: str | bytes, **overrides) -> dict:
    content_bytes = content.encode() if isinstance(content, str) else content
    return {
        "source_path": path,
        "content_base64": base64.b64encode(content_bytes).decode(),
        **overrides,
    }


def make_model_call(
    call_id: int, run_id: int | None = None, reply: str | None = None, **overrides
) -> dict:
    return (
        dict(
            call_id=call_id,
            source_run_id=run_id,
            endpoint="large",
            reply=reply,
            invoked_at=START,
        )
        | overrides
    )


def make_console_request(request_id: int, kind: str, **overrides) -> dict:
    return {
        "request_id": request_id,
        "kind": kind,
        "received_at": timestamp_at(minutes=request_id),
        **overrides,
    }


def make_event(
    run_id: int,
    customer_id: int | None,
    amount: float | None,
    event_date=START.date(),
    event_type="purchase",
) -> dict:
    return dict(
        source_run_id=run_id,
        customer_id=customer_id,
        amount=amount,
        event_date=event_date,
        event_type=event_type,
    )


def output(
    run_id: int,
    customer_id: int | None,
    ltv: float | None = 1.0,
    as_of_date=START.date(),
) -> dict:
    return {
        "source_run_id": run_id,
        "customer_id": customer_id,
        "ltv": ltv,
        "as_of_date": as_of_date,
    }


def make_review_reply(verdict: str, finding: str = "", diff: str = "") -> str:
    sections = {"SEMANTIC_VERDICT": verdict, "SEMANTIC_FINDING": finding, "DIFF": diff}
    return "".join(f"<{tag}>{text}</{tag}>" for tag, text in sections.items())


def make_fix_patch(path: str, removed_line: str = "  sum(abs(amount)) AS ltv,") -> str:
    """Build a unified diff that, by default, turns BAD_CODE into GOOD_CODE."""
    hunk = [
        " SELECT",
        "   customer_id,",
        f"-{removed_line}",
        "+  sum(amount) AS ltv,",
        "   max(event_date) AS as_of_date",
    ]
    return "\n".join([f"--- {path}", f"+++ {path}", "@@ -1,4 +1,4 @@", *hunk])


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to the folder as Parquet. Tables with no rows provided are written empty."""
    for table in (*LAKE_TABLES, *SALES_TABLES):
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def rows(result: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if one column is requested. Timestamps are in UTC."""
    records = [
        tuple(row.values())
        for row in result.select(*(columns or result.columns)).toArrow().to_pylist()
    ]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records
