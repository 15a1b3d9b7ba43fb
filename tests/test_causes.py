"""Tests that failure messages are grouped by cause regardless of wording, language and variable details."""

from pathlib import Path

import pytest

from runaudit.operators import causes
from runaudit.plans import runs
from runaudit.sources.lake import Lake
from tests import builders as b

# These messages are synthetic test data.
ERROR_MESSAGES = {
    "out_of_memory": [
        "Worker 7 ran out of memory in stage 12\n  in step merge_orders line 5",
        "java.lang.OutOfMemoryError: Java heap space",
        "3 단계에서 메모리가 부족합니다",
    ],
    "input_unavailable": [
        "Path /lake/orders/2025-03-01 does not exist",
        "입력 파일 41 을 열 수 없음",
    ],
    "permission_denied": [
        "No right to read the ledger table",
        "  Permission denied: 'orders'\n",
    ],
    "disk_full": [
        "Disk is full",
        "No space left on device",
        "디스크 공간이 부족합니다",
    ],
    "write_conflict": ["Table refunds is locked"],
    "division_by_zero": ["Division by zero in schema sales"],
    "the * ledger refused to balance": [
        f"The {name} ledger refused to balance" for name in ("red", "green", "blue")
    ],
    "checksum * differs": ["Checksum 4f2a differs", "Checksum 'abc' differs"],
    "unexplained": [None, " "],
}
FINDINGS = [
    "Line 11 of build_value leaves refunds out.",
    "sum_2 에서 환불 금액의 부호가 사라진다.",
]
FINDINGS += [
    "Uses abs(), which is forbidden: refunds become positive",
    "The sum conflicts with the refund rule",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [message for messages in ERROR_MESSAGES.values() for message in messages]
    failed_runs = [
        b.run(n, n % 2, b.timestamp_at(hours=n), "FAILED", state_message=text)
        for n, text in enumerate(texts)
    ]
    reviews = [
        *(b.make_review_reply("FAIL", finding) for finding in FINDINGS),
        b.make_review_reply("PASS", "Refunds are fine."),
    ]
    return b.write_tables(
        tmp_path_factory.mktemp("causes"),
        job_runs=[
            *failed_runs,
            *failed_runs,
            *(
                b.run(100 + n, state_message="out of memory, but retried")
                for n in range(5)
            ),
        ],
        model_calls=[
            b.make_model_call(n, 100 + n, reply) for n, reply in enumerate(reviews)
        ],
    )


def test_labels_each_message_with_its_cause(spark, folder):
    expected = {
        message or "": cause
        for cause, messages in ERROR_MESSAGES.items()
        for message in messages
    }
    expected |= dict.fromkeys(FINDINGS, "refunds_not_subtracted")
    assert b.rows(
        runs.label_failure_causes(spark, folder), "message", "cause"
    ) == sorted(expected.items())


def test_aggregates_causes_across_languages_and_sources(spark, folder):
    rows_by_cause = {
        row["cause"]: row
        for row in runs.group_failure_causes(spark, folder).toArrow().to_pylist()
    }
    assert {
        cause: row["failed_runs"]
        for cause, row in rows_by_cause.items()
        if row["failed_runs"]
    } == {cause: len(messages) for cause, messages in ERROR_MESSAGES.items()}
    oom_row = rows_by_cause["out_of_memory"]
    refunds_row = rows_by_cause["refunds_not_subtracted"]
    assert (oom_row["jobs"], oom_row["wordings"], oom_row["languages"]) == (
        2,
        3,
        "en,ko",
    )
    assert (oom_row["first_seen"], oom_row["last_seen"]) == (
        b.START,
        b.timestamp_at(hours=2),
    )
    assert (refunds_row["failed_reviews"], refunds_row["languages"]) == (4, "en,ko")


def test_causes_missing_from_glossary_are_learnt_from_labelled_notes(spark, lake_of):
    messages_by_label = {
        "certificate": [
            "TLS certificate has expired",
            "Zertifikat ist abgelaufen",
            "인증서가 만료되었습니다",
        ],
        "licence": ["no licence seats are free", "Keine Lizenz verfügbar"],
    }
    examples = [
        (label, f"{text}; rerun planned")
        for label, texts in messages_by_label.items()
        for text in texts
    ] * 2
    expected = {
        "Peer certificate expired 3 days ago": "certificate",
        "Abgelaufenes Zertifikat": "certificate",
        "서버 인증서가 만료됨": "certificate",
        "All 40 licence seats taken": "licence",
        "Something else; rerun planned": "something else; rerun planned",
    }
    lake = lake_of(
        job_runs=[
            b.run(n, result="FAILED", state_message=text)
            for n, text in enumerate(expected)
        ],
        failure_notes=[
            {"note_id": n, "message": text, "filed_under": label}
            for n, (label, text) in enumerate(examples)
        ],
    )
    assert (
        dict(b.rows(runs.label_failure_causes(spark, lake), "message", "cause"))
        == expected
    )


def test_groups_finding_variants_under_manually_assigned_label(spark, sample_dir):
    findings_df = runs.group_failure_causes(spark, sample_dir).filter(
        "failed_reviews > 0 AND cause <> 'unexplained'"
    )
    assert b.rows(findings_df, "cause", "languages") == [("refund_sign", "en,ko")]


def test_predictions_match_manual_labels_on_held_out_notes(spark, sample_dir):
    notes_df = Lake(spark, str(Path(sample_dir).with_name("sf0.1"))).failure_notes
    held_out_df = notes_df.filter(
        "note_id % 5 = 0 AND filed_under IS NOT NULL AND trim(message) <> ''"
    )
    predictions = b.rows(
        causes.with_heading(held_out_df, notes_df.filter("note_id % 5 <> 0")),
        "filed_under",
        "heading",
    )
    assert len(predictions) > 200 and sum(
        label == predicted for label, predicted in predictions
    ) >= 0.9 * len(predictions)
