"""Generate small random tables with valid keys and edge-case values in all other columns.

All names, addresses, conversations and corrupted texts are synthetic test data.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timedelta
from random import Random

from tests import builders as b

INF, NAN = float("inf"), float("nan")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"

JOB_IDS = range(1, 15)
CATALOG_JOB_IDS = range(1, 13)
RUN_IDS = range(100, 500)
TASK_KEYS = ["a", "b", "c", "d", "😀", "\N{FULLWIDTH LATIN SMALL LETTER Z}", ""]
SCENARIOS = [
    "normal",
    "stale",
    "incomplete",
    "semantic_bug",
    "runtime_failure",
    "unknown",
    " normal",
    "",
    None,
]
POLICY_VERSIONS = ["1.1.0", "strict", "lax", "broken", "absent", "current"]
TABLE_NAMES = ["t1", "T1", "t2", "t3", "t4", "t5", "t6", "t7", "t8", " T2 ", "", None]

FILES = [
    b.make_source_file("/code/good.sql", b.GOOD_CODE),
    b.make_source_file("/code/bad.sql", b.BAD_CODE + "\n"),
    b.make_source_file(
        "/other/bad.sql", "-- 😀 머리말\r" + b.BAD_CODE.replace("\n", "\r\n")
    ),
    b.make_source_file("/code/twice.sql", f"{b.BAD_CODE}\n{b.BAD_CODE}"),
    b.make_source_file("/code/long.sql", "😀" * 50_000 + "\n" + b.BAD_CODE),
    b.make_source_file(
        "/code/garbled.sql", b"SUM(ABS(\xff\xe2\x82 x\xf0\x9f\x98))\xed\xa0\x80"
    ),
    b.make_source_file("/code/empty.sql", ""),
    b.make_source_file("/code/refused.sql", b.BAD_CODE, error="403 " + "no " * 200),
    b.make_source_file("/code/silent.sql", b.BAD_CODE, error=""),
    {"source_path": "/code/cut.sql", "content_base64": "U0VMRUN"},
    {"source_path": "/code/wrapped.sql", "content_base64": "U0VM\nRUNU\n\n\n"},
    {"source_path": "/code/null.sql"},
]
PATHS = [
    *(entry["source_path"] for entry in FILES),
    "/code/absent.sql",
    "/code/bad.sql",
    "/code/good.sql",
    "",
    None,
]
POLICIES = {
    "current": b.POLICY.replace("0.99", "0.9").replace("medium: 30", "medium: 40"),
    "1.1.0": b.POLICY + "match_workload: batch\n",
    "strict": 'version: strict\r\nmin_completeness: 1\r\nmax_freshness_days: 0.5\r\nmatch_name: "Pay "',
    "lax": 'version: lax\r\tmin_completeness: "0"\rmax_freshness_days: 1000\rmedium: 0\rmatch_tag: GOLD\rmatch_name: p',
    "broken": 'version: "two words"\nversion: fine\nmin_completeness: .5\nmatch_tag: gold\nmatch_owner: ""\n- " "\n-x',
    "flat": b.POLICY.replace("high: 60", "high: 80")
    + f"match_tag:{WIDE_SPACE}pii{HARD_SPACE}\nmatch_owner: Ann7@x",
    "percent": b.POLICY.replace("0.99", "99") + "# match_name: über\nmatch_name: ÜBER",
    "mute": b.POLICY.split("instructions")[0] + '  - ""\n  - \n',
    "empty": "",
}
PATCHES = [
    *(
        b.make_fix_patch(path)
        for path in (
            "/code/bad.sql",
            "bad.sql",
            "/other/bad.sql",
            "/code/twice.sql",
            "/code/long.sql",
        )
    ),
    *(
        b.make_fix_patch(path)
        for path in (
            "/code/refused.sql",
            "/code/good.sql",
            f"{WIDE_SPACE}/code/bad.sql\t",
        )
    ),
    b.make_fix_patch("/code/bad.sql", "sum(abs"),
    b.make_fix_patch("/code/bad.sql", "-- gone"),
    b.make_fix_patch("/code/empty.sql", ""),
    b.make_fix_patch("/code/bad.sql").replace("\n", "\r\n"),
    b.make_fix_patch("/code/bad.sql").replace("\n", "\r"),
    b.make_fix_patch("/code/bad.sql").replace("\n SELECT", ""),
    b.make_fix_patch("/code/bad.sql") + "\n@@ -9 +9 @@\n x",
    b.make_fix_patch("/code/bad.sql") + "\n+" + "x" * 20_000,
    f"```diff\n{b.make_fix_patch('/code/bad.sql')}\n```\nmore ``` words",
    f"```\n{b.make_fix_patch('/code/bad.sql')}",
    "--- /code/bad.sql\n+++ /code/bad.sql\n@@\n+only added",
    "--- /code/empty.sql\n@@\n-\n+filled",
    "--- /code/bad.sql",
    "```no line break```",
    "",
]
EDGE_CASE_EVIDENCE_ITEMS = [
    {},
    {"source": "llm", "metric": "fallback", "value": "model said no"},
    {"metric": "result_state", "value": "SUCCESS"},
    {
        "source": 7,
        "metric": ["x"],
        "value": {"a": 1},
        "threshold": "1",
        "passed": "false",
        "finding": True,
    },
    {
        "source": "quality_metrics",
        "metric": "completeness",
        "value": "1.0",
        "passed": True,
    },
    {
        "source": "quality_metrics",
        "metric": "freshness_days",
        "value": None,
        "passed": None,
    },
    {"source": "quality_metrics", "value": 1e300, "threshold": -2, "passed": False},
    {
        "source": "semantic_policy",
        "metric": "semantic_policy_violations",
        "value": 1,
        "passed": False,
        "finding": "부호",
    },
    {
        "source": "semantic_policy",
        "metric": "completeness",
        "value": 0.5,
        "passed": True,
    },
]
INVALID_EVIDENCE_JSON = [
    None,
    "",
    "[]",
    "null",
    '{"source": "x"}',
    "[1, {}]",
    "[null, {}]",
    '[{"source": "x"}] x',
    "[{'a': 1}]",
]
INVALID_EVIDENCE_JSON += [
    '[{"source": "x"}],"y":1',
    '[{"source": "x"}],"whole":true}',
    '[{"source": "x"}]]',
]


class _RandomSampler(Random):
    def one(self, *options):
        return self.choice(options)

    def some(self, factory, max_size: int) -> list | None:
        """Return None or a random list, which may be empty or contain nulls."""
        if self.random() < 0.15:
            return None
        return [
            factory() if self.random() < 0.9 else None
            for _ in range(self.randint(0, max_size))
        ]

    def job(self) -> int:
        return 1 if self.random() < 1 / 3 else self.choice(JOB_IDS)

    def run(self) -> int:
        return (
            RUN_IDS[0]
            if self.random() < 0.1
            else self.randrange(RUN_IDS.start, RUN_IDS.stop + 10)
        )

    def time(self) -> datetime:
        """Sample a timestamp across a DST transition, mostly in 3-hour steps so ties and exact gaps are common."""
        return b.timestamp_at(
            hours=3 * self.randint(0, 30),
            microseconds=self.one(0, 0, 0, 0, 1_000, -1_000, 1_500, -1),
        )

    def day(self):
        return self.one(
            None, *(b.timestamp_at(days=days).date() for days in range(-1, 6))
        )


def _generate_run(rng: _RandomSampler, run_id: int) -> dict:
    def generate_parameter() -> dict:
        return {
            "name": rng.one("scenario", "Scenario", None),
            "value": rng.choice(SCENARIOS),
        }

    end = rng.time()
    return b.run(
        run_id,
        rng.job(),
        result=rng.one(*["SUCCESS"] * 7, "FAILED", "CANCELED", "success", "", None),
        end_ms=rng.one(*[b.epoch_ms(end)] * 20, 0, -5, None),
        start_ms=rng.one(
            *(
                b.epoch_ms(end) - 1000 * duration_s
                for duration_s in (60, 60, 61, 70, 40_000, 0, -5)
            ),
            0,
            None,
        ),
        life_cycle_state=rng.one(
            *["TERMINATED"] * 9, "SKIPPED", "INTERNAL_ERROR", "RUNNING", None
        ),
        state_message=rng.one(
            None,
            "",
            " ",
            'say "no"\n',
            "😀" * 1_200,
            f"Worker {run_id} ran out of memory",
        ),
        parameters=rng.some(generate_parameter, 3),
        tasks=rng.some(lambda: b.task(rng.choice(PATHS), rng.one(*TASK_KEYS, None)), 3),
        setup_ms=rng.one(*[0] * 8, 5, None),
        queue_ms=rng.one(-1, None, 10, 11, 12, 500),
        execution_ms=rng.one(None, -1, 0, 9_000, *range(100, 110)),
        listed_at=b.timestamp_at(
            hours=9 * ((end - b.START) // timedelta(hours=9) + rng.one(1, 1, 1, 2))
        ),
    )


def _generate_job(rng: _RandomSampler, job_id: int) -> dict:
    def generate_task() -> dict:
        task_index = rng.randrange(len(TASK_KEYS))
        upstream_keys = TASK_KEYS if job_id % 4 == 0 else TASK_KEYS[:task_index]
        task_key = rng.one(*[TASK_KEYS[task_index]] * 9, None)
        return b.task(
            rng.choice(PATHS),
            task_key,
            rng.some(lambda: rng.one(*upstream_keys, "nowhere"), 4),
        )

    return b.job(
        job_id,
        job_name=rng.one(
            None,
            "",
            " ",
            "Pay LTV",
            f"{WIDE_SPACE}pay day",
            "P",
            "Übersicht 100%",
            "정산",
        ),
        owner=rng.one(None, "", "ann7@x", "BOB@X"),
        workload=rng.one(None, "batch", "BATCH", "adhoc", "watcher", "analyzer"),
        tags=rng.some(
            lambda: rng.one("starter", "Starter", "gold", "Gold", "pii", "other"), 3
        ),
        tasks=rng.some(generate_task, 7),
        input_tables=rng.some(lambda: rng.choice(TABLE_NAMES), 3),
        output_tables=rng.some(lambda: rng.choice(TABLE_NAMES), 2),
    )


def _generate_timeline_slice(rng: _RandomSampler) -> dict:
    run_id, start = rng.run(), rng.time()
    return {
        "run_id": run_id,
        "job_id": rng.one(*[1 + run_id % 4] * 9, 14),
        "task_key": rng.one(None, None, *TASK_KEYS),
        "period_start": start,
        "period_end": start
        + timedelta(hours=rng.one(-1, 0, 1, 3, 6, 30), microseconds=rng.one(0, 0, 700)),
        "result_state": rng.one(None, "SUCCESS", "SUCCESS", "FAILED", ""),
    }


def _generate_business_rows(rng: _RandomSampler) -> tuple[list[dict], list[dict]]:
    events, outputs = [], []
    for _ in range(900):
        run_id, customer_id, event_date = (
            rng.run(),
            rng.one(None, *range(30)),
            rng.day(),
        )
        amounts = [
            rng.one(*[10.1, 20.2, 7.07] * 6, -3.3, -3.3, -50.0, 0.0, None, NAN, INF)
            for _ in range(2)
        ]
        event_type = rng.one(
            "purchase", "refund", f"{WIDE_SPACE}REFUND\n", "Cancellation", None
        )
        net, gross = (
            sum(map(transform, filter(None, amounts))) for transform in (float, abs)
        )
        events += [
            b.make_event(run_id, customer_id, amount, event_date, event_type)
            for amount in amounts
        ] * rng.one(*[1] * 12, 0, 2)
        ltv = rng.one(
            *[round(net, 2)] * 8, round(gross, 2), round(gross, 2), None, -INF, 1.23
        )
        outputs += [b.output(run_id, customer_id, ltv, event_date)] * rng.one(
            *[1] * 12, 0, 2
        )
    return events, outputs


def _generate_model_call(rng: _RandomSampler, call_id: int) -> dict:
    verdict = rng.one("FAIL", "FAIL", f"\n fail{WIDE_SPACE}", "PASS", "", "maybe")
    reply = b.make_review_reply(
        verdict,
        rng.one("", " The minus sign is lost. ", "😀" * 2_100),
        rng.choice(PATCHES),
    )
    is_question = rng.random() < 0.2
    return b.make_model_call(
        call_id,
        None if is_question else rng.run(),
        rng.one(
            *[reply] * 9,
            None,
            "",
            reply[:60],
            reply.lower(),
            f"</SEMANTIC_VERDICT></DIFF>{reply}",
            reply * 2,
        ),
        request_id=rng.randrange(300) if is_question else None,
        endpoint=rng.one("large", "small"),
        error=rng.one(*[None] * 12, "", "429 slow down", "é" * 2_100),
        latency_ms=rng.one(None, *range(0, 900, 37)),
        input_tokens=rng.one(None, 5, 70),
        output_tokens=rng.one(None, 0, 9),
        invoked_at=rng.time() + timedelta(minutes=rng.one(0, 0, 15, 30)),
    )


def _report(rng: _RandomSampler, run_id: int) -> dict:
    checks = [
        dict(
            source="quality_metrics",
            metric=metric,
            value=rng.one(0, 0.9, 0.99, 2),
            passed=rng.random() < 0.8,
        )
        for metric in ("negative_ltv", "completeness", "freshness_days")
    ]
    evidence = json.dumps(
        rng.sample(checks + EDGE_CASE_EVIDENCE_ITEMS, rng.randint(1, 7)),
        ensure_ascii=rng.random() < 0.5,
    )
    snapshot = rng.one(
        None, POLICIES["current"].replace("\n", " \r\n\n"), *POLICIES.values()
    )
    return b.make_report(
        run_id,
        rng.job(),
        scenario=rng.choice(SCENARIOS),
        report_locale=rng.one("ko", "en", "EN", None),
        verdict=rng.one("PASS", "WARN", "FAIL", "FAIL", "pass"),
        severity=rng.one("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"),
        score=rng.one(0.0, 15.0, 25.0, 30.0, 40.0, 60.0, 80.0, -1.0),
        evidence_json=rng.one(
            *[evidence] * 5,
            f" {evidence}\n",
            evidence[:-2],
            rng.choice(INVALID_EVIDENCE_JSON),
        ),
        suggested_diff=rng.one(None, "", PATCHES[0]),
        policy_version=rng.one("1.1.0", "lax", ""),
        policy_hash=hashlib.sha256(
            rng.one(snapshot or "", "other").encode()
        ).hexdigest(),
        policy_snapshot=snapshot,
        created_at=rng.time(),
    )


def _generate_console_request(rng: _RandomSampler, request_id: int) -> dict:
    def generate_chat_turn() -> dict:
        role = rng.one("user", "assistant", "system", "User", None)
        return {"role": role, "content": rng.one("Hi", None, "😀" * 2_001)}

    return b.make_console_request(
        request_id,
        rng.one(
            "register",
            *["update"] * 5,
            "question",
            "question",
            "question",
            "backfill",
            "locale",
            "other",
        ),
        job_id=rng.one(*[rng.job()] * 5, 13, 14, 0, -1, 99, None),
        enabled=rng.one(True, False, None, None),
        policy_version=rng.one(
            None,
            None,
            None,
            "lax",
            f"{WIDE_SPACE}strict\n",
            "two words",
            "",
            "v" * 33,
            "-x",
        ),
        source_run_id=rng.one(None, rng.run(), rng.run()),
        locale=rng.one("ko", "en", "en", "EN", None),
        message=rng.one(
            None,
            f"{HARD_SPACE}\n",
            "Why?",
            " 왜요? ",
            "Is it 100%s?",
            f" {'😀' * 2_000} ",
            "x" * 2_001,
        ),
        history=rng.some(generate_chat_turn, 9),
        email=rng.one(None, "", "ann@example.org", "é" * 300),
        user_name=rng.one(None, "", "bob"),
        received_at=rng.time(),
    )


def _generate_watched_job(rng: _RandomSampler, job_id: int) -> dict:
    return b.make_watched_job(
        job_id,
        job_id in (1, 13) or rng.random() < 0.8,
        status=(
            "ACTIVE" if job_id == 1 else rng.one("ACTIVE", "ACTIVE", "ACTIVE", "PAUSED")
        ),
        job_name=rng.one(None, "old name"),
        policy_version=rng.choice(POLICY_VERSIONS),
        output_table_overrides=rng.one(None, "", " , ", f"A,a ,{WIDE_SPACE}b,"),
        added_by=rng.one(None, "someone"),
        updated_at=rng.one(b.START, rng.time()),
    )


def _generate_request(rng: _RandomSampler, run_id: int) -> dict:
    return b.make_request(
        run_id,
        rng.one(
            "PENDING",
            "RUNNING",
            "RUNNING",
            "COMPLETED",
            "COMPLETED",
            "FAILED",
            "pending",
        ),
        rng.job(),
        scenario=rng.choice(SCENARIOS),
        report_locale=rng.one("ko", "en", "ja", None),
        analyzer_run_id=rng.one(None, rng.run(), rng.run()),
        requested_at=rng.time(),
        updated_at=rng.time(),
        error=rng.one(None, "left behind"),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables in random row order, skewed so that one job has about a third of the runs."""
    rng = _RandomSampler(seed)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    files = [
        *FILES,
        *(
            b.make_source_file(f"/policies/{name}.yml", text)
            for name, text in POLICIES.items()
        ),
        b.make_source_file("/policies/refused.yml", b.POLICY, error="403"),
        b.make_source_file("/policies/notes.yaml", b.POLICY),
    ]
    events, outputs = _generate_business_rows(rng)
    return {
        "job_runs": shuffle_with_duplicates(
            [_generate_run(rng, run_id) for run_id in RUN_IDS]
        ),
        "job_catalog": [_generate_job(rng, job_id) for job_id in CATALOG_JOB_IDS],
        "run_timeline": shuffle_with_duplicates(
            [_generate_timeline_slice(rng) for _ in range(1_500)]
        ),
        "workspace_files": [
            {**entry, "modified_at": rng.one(None, rng.time(), rng.time())}
            for entry in files
        ],
        "customer_events": events,
        "customer_ltv": outputs,
        "model_calls": [_generate_model_call(rng, call_id) for call_id in range(800)],
        "watched_jobs": [
            _generate_watched_job(rng, job_id)
            for job_id in (0, 1, 13, 14, *rng.sample(range(2, 13), 7))
        ],
        "watcher_state": [
            b.make_cursor(
                job_id, rng.one(None, rng.time(), b.timestamp_at(hours=9)), rng.run()
            )
            for job_id in JOB_IDS[::2]
        ],
        "analysis_requests": [
            _generate_request(rng, run_id) for run_id in rng.sample(range(90, 510), 150)
        ],
        "run_reports": [
            _report(rng, run_id) for run_id in rng.sample(range(90, 510), 220)
        ],
        "console_requests": shuffle_with_duplicates(
            [_generate_console_request(rng, request_id) for request_id in range(300)]
        ),
    }
