"""Completion functions for ``LiveModel``.

Each is a closure that depends only on the standard library, so executors can run it without this package.
"""

from __future__ import annotations

import json
import re
import urllib.request

from runaudit.functions.replies import VERDICT_TAG
from runaudit.operators.models import Completion


def chat_endpoint(
    url: str, model: str, token: str | None = None, timeout_seconds: float = 120
) -> Completion:
    """Return a completion function that calls an HTTP chat-completions endpoint."""
    headers = {"Content-Type": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"

    def complete(prompt: str, max_tokens: int):
        body = {
            "model": model,
            "max_tokens": max_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            response_body = json.load(response)
        choices = response_body.get("choices")
        usage = response_body.get("usage") or {}
        reply = choices[0]["message"]["content"] if choices else None
        return reply, usage.get("prompt_tokens"), usage.get("completion_tokens")

    return complete


def keyword_model(
    forbidden_text: str = "sum(abs(", max_source_chars: int = 40_000
) -> Completion:
    """Return an offline stub of the review model that fails code containing ``forbidden_text``.

    It simulates a context limit by raising an error when the code exceeds ``max_source_chars``.
    """
    pattern = re.compile(re.escape(forbidden_text), re.IGNORECASE | re.ASCII)

    def complete(prompt: str, max_tokens: int):
        sources = [task["source"] for task in json.loads(prompt)["task_sources"]]
        if sum(map(len, sources)) > max_source_chars:
            raise ValueError("prompt too long")
        if not sources:
            verdict = "UNKNOWN"
        else:
            verdict = "FAIL" if any(map(pattern.search, sources)) else "PASS"
        return f"<{VERDICT_TAG}>{verdict}</{VERDICT_TAG}>"

    return complete
