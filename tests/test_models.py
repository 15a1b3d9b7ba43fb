"""Tests for model calls: concurrency limits, latency tracking, reply caching and failures recorded as rows."""

import io
import json
import time
import urllib.request

import pytest

from runaudit.jobs import asking
from runaudit.operators.models import LiveModel, FlushPolicy
from runaudit.sources.endpoints import chat_endpoint
from runaudit.sources.store import Store
from tests import builders as b


def request_review_replies(store, model, *prompts: str):
    prompts_df = store.spark.createDataFrame(
        list(enumerate(prompts)), "source_run_id bigint, prompt string"
    ).repartition(8)
    return asking.get_or_request_replies(
        store, asking.REVIEW_REPLIES, prompts_df, prompts_df, model, max_tokens=9
    )


def make_logging_model(path, **options) -> LiveModel:
    def complete(prompt: str, max_tokens: int):
        start_time = time.time()
        time.sleep(0.05)
        with open(path, "a") as log:
            log.write(json.dumps([prompt, max_tokens, start_time, time.time()]) + "\n")
        if "explode" in prompt:
            raise RuntimeError("429 too many requests")
        return {
            "count": ("counted", 11, 2),
            "nothing": None,
            "garble": "half " + chr(0xD83D),
        }.get(prompt, "fine")

    return LiveModel(complete, "logging", **options)


def read_logged_calls(path) -> list[list]:
    return [json.loads(line) for line in path.read_text().splitlines()]


def test_call_results_are_stored_and_only_changed_prompts_are_resent(store, tmp_path):
    model = make_logging_model(tmp_path / "calls")
    prompts = ["count", "nothing", "garble", "explode"]
    for last_prompt in ("first wording", "first wording", "second wording"):
        replies = request_review_replies(store, model, *prompts, last_prompt)
        assert b.rows(replies, "source_run_id", "reply", "error", "input_tokens") == [
            (0, "counted", None, 11),
            (1, None, None, None),
            (2, "half ?", None, None),
            (3, None, "429 too many requests", None),
            (4, "fine", None, None),
        ]
    assert min(b.rows(replies, "latency_ms")) >= 50
    sent_prompts = [call[0] for call in read_logged_calls(tmp_path / "calls")]
    assert sorted(sent_prompts) == sorted([*prompts, "first wording", "second wording"])


def test_malformed_response_is_recorded_as_error_row(store):
    responses = {
        "text count": ("a", "12", 1),
        "huge count": ("a", 1 << 70, 1),
        "pair": ("a", 1),
        "number": 5,
        "ok": "a",
    }
    replies = request_review_replies(
        store, LiveModel(lambda prompt, _: responses[prompt], "odd"), *responses
    )
    outcomes = replies.selectExpr("source_run_id", "reply", "error IS NOT NULL")
    assert b.rows(outcomes) == [
        *((run_id, None, True) for run_id in range(4)),
        (4, "a", False),
    ]


def test_committed_batch_is_not_resent_after_crash(store, tmp_path, monkeypatch):
    model = make_logging_model(tmp_path / "calls", calls_per_write=8)
    prompts = list("abcdefghijklmnopqrstuvwx")
    original_upsert = Store.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="simulated"
    ):
        patched.setattr(Store, "upsert", upsert_then_crash)
        request_review_replies(store, model, *prompts)
    assert 0 < store.read(asking.REVIEW_REPLIES).count() < len(prompts)
    assert request_review_replies(store, model, *prompts).count() == len(prompts)
    assert sorted(call[0] for call in read_logged_calls(tmp_path / "calls")) == prompts


def test_stored_replies_are_not_rewritten_for_each_batch(store):
    model = LiveModel(lambda prompt, _: prompt, "echo", calls_per_write=3)
    assert b.rows(
        request_review_replies(store, model, *["hello"] * 24), "source_run_id"
    ) == list(range(24))
    written_df = (
        store.spark.read.option("recursiveFileLookup", True)
        .schema("source_run_id bigint")
        .parquet(store.root)
    )
    assert written_df.count() <= 2 * 24


def test_staged_replies_are_recovered_after_crash(store, tmp_path, monkeypatch):
    model = make_logging_model(tmp_path / "calls", calls_per_write=3)
    prompts = list("abcdefgh")
    original_append = Store.append

    def append_then_crash(*args):
        original_append(*args)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="simulated"
    ):
        patched.setattr(Store, "append", append_then_crash)
        request_review_replies(store, model, *prompts)
    assert 0 < store.read(asking.PENDING_REVIEWS).count() <= 3
    assert request_review_replies(store, model, *prompts).count() == len(prompts)
    assert sorted(call[0] for call in read_logged_calls(tmp_path / "calls")) == prompts
    assert store.read(asking.PENDING_REVIEWS).isEmpty()


def test_batch_size_grows_only_when_model_throughput_is_high():
    flush_policy = FlushPolicy(calls=2_000, seconds=30)
    assert flush_policy.next_portion(answered=2_000, elapsed=2) == 30_000
    assert flush_policy.next_portion(answered=2_000, elapsed=500) == 2_000
    assert flush_policy.next_portion(answered=0, elapsed=1) == 2_000


def test_calls_respect_concurrency_limit(store, tmp_path):
    request_review_replies(
        store, make_logging_model(tmp_path / "calls", concurrency=2), *["hello"] * 24
    )
    intervals = [call[2:] for call in read_logged_calls(tmp_path / "calls")]
    assert len(intervals) == 24
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_only_valid_questions_are_sent_each_with_one_report(store_of, tmp_path):
    # The questions are synthetic test data.
    messages = [
        (1, "Why did it fail?"),
        (2, "explode"),
        (1, " "),
        (1, "x" * 2_001),
        (3, "And this one?"),
    ]
    store = store_of(
        run_reports=[
            b.make_report(1, summary="first summary"),
            b.make_report(2, summary="second summary"),
        ],
        console_requests=[
            b.make_console_request(n, "question", source_run_id=run_id, message=text)
            for n, (run_id, text) in enumerate(messages)
        ],
    )
    answers = asking.answer_questions(store, make_logging_model(tmp_path / "calls"))
    statuses = [status for _, status in b.rows(answers, "request_id", "status")]
    assert statuses == ["ANSWERED", "FAILED", "EMPTY", "TOO_LONG", "NO_REPORT"]
    actual_calls = [
        ("first summary" in call[0], "second summary" in call[0], call[1])
        for call in read_logged_calls(tmp_path / "calls")
    ]
    assert sorted(actual_calls) == [(False, True, 700), (True, False, 700)]


def test_chat_endpoint_sends_max_tokens_and_parses_token_usage(monkeypatch):
    responses = [
        {
            "choices": [{"message": {"content": "네"}}],
            "usage": {"prompt_tokens": 3, "completion_tokens": 1},
        },
        {},
    ]
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(json.dumps(responses[len(sent_requests) - 1]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy values.
    complete = chat_endpoint(
        "https://models.example.org/chat", "large", "not-a-real-token"
    )
    assert [complete("안녕", 700), complete("again", 700)] == [
        ("네", 3, 1),
        (None, None, None),
    ]
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-token"
    messages = [{"role": "user", "content": "안녕"}]
    assert json.loads(sent_requests[0].data) == {
        "model": "large",
        "max_tokens": 700,
        "messages": messages,
    }
