"""Tests for detecting policy violations in model replies, and for validating and applying suggested patches."""

import pytest

from runaudit.plans import reviews
from tests import builders as b

SOURCE_PATH = "/code/value.sql"
FIX_PATCH = b.make_fix_patch(SOURCE_PATH)


def make_failing_review(patch: str) -> str:
    return b.make_review_reply("FAIL", diff=patch)


# Each case is (reply, is a violation, patch accepted, call status).
REPLY_CASES = {
    "bare": (make_failing_review(FIX_PATCH), True, True, "SUCCESS"),
    "fenced": (
        make_failing_review(f"```diff\n{FIX_PATCH}\n```"),
        True,
        True,
        "SUCCESS",
    ),
    "verdict in lower case": (
        b.make_review_reply("\nfail\n", diff=FIX_PATCH),
        True,
        True,
        "SUCCESS",
    ),
    "file named without folder": (
        make_failing_review(b.make_fix_patch("value.sql.py")),
        True,
        True,
        "SUCCESS",
    ),
    "removes part of a line": (
        make_failing_review(b.make_fix_patch(SOURCE_PATH, "abs(amount)")),
        True,
        True,
        "SUCCESS",
    ),
    "other file": (
        make_failing_review(b.make_fix_patch("/code/other.sql")),
        True,
        False,
        "REJECTED",
    ),
    "invented line": (
        make_failing_review(b.make_fix_patch(SOURCE_PATH, "sum(total)")),
        True,
        False,
        "REJECTED",
    ),
    "two context lines": (
        make_failing_review(FIX_PATCH.replace("\n SELECT", "")),
        True,
        False,
        "REJECTED",
    ),
    "only inserts": (
        make_failing_review(FIX_PATCH.replace("\n-  ", "\n   ")),
        True,
        False,
        "REJECTED",
    ),
    "no patch": (make_failing_review(""), True, False, "REJECTED"),
    "fence without a line break": (
        make_failing_review("```patch```"),
        True,
        False,
        "REJECTED",
    ),
    "patch without a breach": (
        b.make_review_reply("PASS", diff=FIX_PATCH),
        False,
        True,
        "SUCCESS",
    ),
    "no tags": ("FAIL", False, False, "SUCCESS"),
    "closing tag first": (
        "</SEMANTIC_VERDICT>" + make_failing_review(""),
        False,
        False,
        "SUCCESS",
    ),
    "empty": ("", False, False, "SUCCESS"),
}
# Each case is (file content, hunk, (outcome, start line of the change, patched text)).
HUNK_CASES = {
    "mixed line ends": (
        "a\r\nb\rc\n",
        " b\n-c\n+d\n+e",
        ("applied", 2, "a\nb\nd\ne\n"),
    ),
    "removes the last line": ("😀\nb", "-b", ("applied", 2, "😀")),
    "removes everything": ("a", "-a", ("applied", 1, "")),
    "part of a line": ("ab", "-b", ("conflict", None, None)),
    "overlapping places": ("a\na\na", " a\n-a", ("ambiguous", None, None)),
    "two hunks": ("a", "-a\n@@\n+b", ("unsupported", None, None)),
    "nothing to find": ("a", "+b", ("unsupported", None, None)),
    "absent file": (None, "-a", ("no_file", None, None)),
}


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory) -> dict:
    data_dir = b.write_tables(
        tmp_path_factory.mktemp("replies"),
        job_runs=[b.run(1, tasks=[b.task(SOURCE_PATH)])],
        workspace_files=[
            b.make_source_file(SOURCE_PATH, b.BAD_CODE),
            b.make_source_file("/code/other.sql", b.BAD_CODE),
        ],
        model_calls=[
            b.make_model_call(call_id, 1, case[0])
            for call_id, case in enumerate(REPLY_CASES.values())
        ],
    )
    accepted_ids = b.rows(
        reviews.verify_diffs(spark, data_dir).filter("accepted"), "call_id"
    )
    invocations = b.rows(
        reviews.log_invocations(spark, data_dir), "call_id", "semantic_failed", "status"
    )
    return {
        case: (is_violation, call_id in accepted_ids, status)
        for case, (call_id, is_violation, status) in zip(REPLY_CASES, invocations)
    }


@pytest.mark.parametrize("case", REPLY_CASES)
def test_violation_flag_patch_acceptance_and_call_status(judged, case):
    assert judged[case] == REPLY_CASES[case][1:]


def test_path_with_trailing_slash_matches_by_basename(spark, lake_of):
    lake = lake_of(
        job_runs=[b.run(1, tasks=[b.task("/code/value//")])],
        workspace_files=[b.make_source_file("/code/value//", b.BAD_CODE)],
        model_calls=[
            b.make_model_call(1, 1, make_failing_review(b.make_fix_patch("value"))),
            b.make_model_call(2, 1, make_failing_review(b.make_fix_patch("other"))),
        ],
    )
    assert b.rows(
        reviews.verify_diffs(spark, lake), "matching_sources", "accepted"
    ) == [(0, False), (1, True)]


def test_patch_applies_only_when_hunk_matches_exactly_once(spark, lake_of):
    calls, files = [], []
    for index, (text, hunk, _) in enumerate(HUNK_CASES.values()):
        calls.append(
            b.make_model_call(
                index, 1, make_failing_review(f"--- /{index}\n+++ /{index}\n@@\n{hunk}")
            )
        )
        files += [] if text is None else [b.make_source_file(f"/{index}", text)]
    result = reviews.apply_suggested_diffs(
        spark, lake_of(model_calls=calls, workspace_files=files).folder
    )
    assert [row[2:] for row in b.rows(result)] == [
        outcome for *_, outcome in HUNK_CASES.values()
    ]
