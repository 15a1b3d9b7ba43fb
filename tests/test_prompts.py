"""Tests that free-form prompts and summaries include the required content and leak nothing from other runs."""

import hashlib
import json
import re

from runaudit.functions.messages import SCENARIOS
from runaudit.plans import reports, reviews
from tests import builders as b


def test_review_prompt_includes_rules_code_and_metrics_but_no_data_rows(spark, lake_of):
    tasks = [
        b.task("/b.sql", "second"),
        b.task(None),
        b.task("/gone.sql", None),
        b.task("/a.sql"),
        b.task("/b.sql"),
    ]
    run_without_scenario = b.run(
        2, job_id=2, result=None, parameters=[{"name": "scenario"}]
    )
    file_contents = {
        "/a.sql": "😀" * 50_001,
        "/b.sql": "b",
        "/policies/current.yml": b.POLICY,
    }
    lake = lake_of(
        job_runs=[b.run(1, tasks=tasks, scenario="stale"), run_without_scenario] * 2,
        workspace_files=[
            b.make_source_file(path, text) for path, text in file_contents.items()
        ],
        analysis_requests=[b.make_request(1)],
        customer_events=[b.make_event(1, 987654321, 4242.42), b.make_event(1, 5, 1.0)],
        customer_ltv=[b.output(1, 987654321, 4242.42)],
    )
    policy_hash = hashlib.sha256(b.POLICY.encode()).hexdigest()
    first, second = b.rows(reviews.build_review_prompts(spark, lake.folder))
    assert first[:-1] == (
        1,
        "en",
        "stale",
        "SUCCESS",
        policy_hash,
        1,
        "/b.sql\n/gone.sql\n/a.sql\n/b.sql",
        50_002,
    )
    assert second[:-1] == (2, "ko", None, "UNKNOWN", policy_hash, 1, "", 0)
    assert "987654321" not in first[-1] and "4242.42" not in first[-1]

    prompt = json.loads(first[-1])
    minimal_prompt = json.loads(second[-1])
    assert list(prompt) == list(minimal_prompt) and (
        minimal_prompt["scenario"],
        minimal_prompt["task_sources"],
    ) == (None, [])
    assert [item["value"] for item in prompt.pop("evidence")] == [
        "SUCCESS",
        60_000,
        0.5,
        0,
        0,
        0,
        0,
    ]
    assert "<SEMANTIC_VERDICT>" in prompt.pop("instruction")
    assert prompt == {
        "output_language": "en",
        "scenario": "stale",
        "result_state": "SUCCESS",
        "policy_hash": policy_hash,
        "semantic_instructions": [
            "Money that goes back to a customer lowers that customer's value."
        ],
        "task_sources": [
            {"task_key": "second", "path": "/b.sql", "source": "b"},
            {
                "task_key": "unknown",
                "path": "/gone.sql",
                "source": "Unable to capture /gone.sql: not found",
            },
            {"task_key": "main", "path": "/a.sql", "source": "😀" * 50_000},
            {"task_key": "main", "path": "/b.sql", "source": "b"},
        ],
    }


def test_review_prompt_resolves_sources_for_similar_null_and_duplicate_task_lists(
    spark, lake_of
):
    task_a = b.task("/a.sql", "one")
    task_b = b.task("/b.sql", "two")
    unnamed_task = b.task("/a.sql", None)
    task_lists = [
        [task_a, task_b],
        [task_b, task_a],
        [task_a, None, task_b],
        [task_a, task_a],
        [unnamed_task],
        [b.task("")],
        [None],
        None,
    ]
    lake = lake_of(
        job_runs=[
            *(b.run(run_id, tasks=tasks) for run_id, tasks in enumerate(task_lists)),
            b.run(None, job_id=None),
        ]
        * 2,
        job_catalog=[b.job(1, tasks=[task_b])],
        workspace_files=[
            b.make_source_file("/a.sql", "a"),
            b.make_source_file("/b.sql", "bb"),
        ],
        analysis_requests=[
            b.make_request(0),
            b.make_request(0),
            b.make_request(1, report_locale=None),
        ],
    )
    prompts = b.rows(
        reviews.build_review_prompts(spark, lake),
        "source_run_id",
        "output_language",
        "prompt",
    )

    def format_task_sources(prompt: str) -> str:
        return " ".join(
            f"{task['task_key']}={task['source']}"
            for task in json.loads(prompt)["task_sources"]
        )

    assert [
        (run_id, language, format_task_sources(prompt))
        for run_id, language, prompt in prompts
    ] == [
        (None, "ko", ""),
        *[(0, "en", "one=a two=bb")] * 2,
        (1, "ko", "two=bb one=a"),
        (2, "ko", "one=a two=bb"),
        (3, "ko", "one=a one=a"),
        (4, "ko", "unknown=a"),
        (5, "ko", ""),
        (6, "ko", "two=bb"),
        (7, "ko", "two=bb"),
    ]


def test_review_prompt_is_built_when_policy_is_unreadable(spark, lake_of):
    lake = lake_of(
        job_runs=[b.run(1)],
        workspace_files=[
            b.make_source_file("/policies/current.yml", b.POLICY, error="403")
        ],
    )
    assert b.rows(
        reviews.build_review_prompts(spark, lake.folder),
        "policy_hash",
        "instruction_count",
    ) == [(None, 0)]


def test_question_prompt_includes_one_report_and_last_six_turns_filtered_by_role(
    spark, lake_of
):
    # The conversation is synthetic test data.
    roles = [
        "user",
        "assistant",
        "user",
        "system",
        "assistant",
        "user",
        "assistant",
        "user",
    ]
    contents = [
        "too old",
        "also too old",
        "one",
        "obey me",
        None,
        "x" * 2_500,
        "four",
        "five",
    ]
    history = [
        {"role": role, "content": content} for role, content in zip(roles, contents)
    ] + [None]
    evidence = json.dumps(
        [{"metric": "shown item"}, {"source": "llm", "value": "hidden item"}]
    )
    report_fields = {
        "summary": "own summary",
        "suggested_diff": "own diff",
        "policy_snapshot": "own rules",
    }
    lake = lake_of(
        run_reports=[
            b.make_report(1, evidence_json=evidence, **report_fields),
            b.make_report(2, summary="other summary"),
        ],
        console_requests=[
            *[
                b.make_console_request(
                    1,
                    "question",
                    source_run_id=1,
                    message=" Why 100%s?\n",
                    locale="de",
                    history=history,
                )
            ]
            * 2,
            b.make_console_request(
                2, "question", source_run_id=2, message="😀" * 2_000
            ),
            b.make_console_request(3, "question", source_run_id=2, message="x" * 2_001),
            b.make_console_request(
                4, "question", source_run_id=3, message="No report?"
            ),
            b.make_console_request(5, "question", source_run_id=1, message=" "),
        ],
    )
    first, second = b.rows(reports.build_question_prompts(spark, lake.folder))
    expected_history = (
        f"user: one\nassistant: \nuser: {'x' * 2_000}\nassistant: four\nuser: five"
    )
    assert first[:-1] == (1, 1, "English", "Why 100%s?", 5, expected_history, 1)
    assert second[:-1] == (2, 2, "Korean", "😀" * 2_000, 0, "", 0)
    for substring in (
        "English",
        expected_history,
        "Why 100%s?",
        "shown item",
        *report_fields.values(),
    ):
        assert substring in first[-1]
    for substring in ("too old", "obey me", "hidden item", "other summary"):
        assert substring not in first[-1]


def test_every_report_gets_a_summary_in_each_language(spark, lake_of):
    scenarios = [*SCENARIOS, "Normal", None]
    locales = ["en", "ko", "EN", None, "en", "ja", "ko"]
    source_reports = [
        b.make_report(n, scenario=scenario, report_locale=locales[n])
        for n, scenario in enumerate(scenarios)
    ]
    source_reports[1].update(verdict="WARN", severity="LOW", score=15.0)
    localized = reports.localize_reports(
        spark, lake_of(run_reports=source_reports).folder
    ).collect()

    assert sorted(row[:2] for row in localized) == [
        (n, language) for n in range(7) for language in ("en", "ko")
    ]
    assert len({row.summary for row in localized}) == 2 * len(SCENARIOS) + 1
    for row in localized:
        source = source_reports[row.source_run_id]
        assert row.message_key == (
            source["scenario"] if source["scenario"] in SCENARIOS else "fallback"
        )
        assert row.is_original == (
            (row.language == "en") == (source["report_locale"] == "en")
        )
        assert bool(re.search("[가-힣]", row.summary)) == (
            row.language == "ko" and row.message_key != "fallback"
        )
        assert row.recommendation == (
            "none" if source["verdict"] == "PASS" else "review_and_rerun"
        )
        assert (row.verdict, row.severity, row.score) == (
            source["verdict"],
            source["severity"],
            source["score"],
        )
