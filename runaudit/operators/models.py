"""LLM batch inference operators that map a DataFrame of prompts to a DataFrame of replies."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runaudit.operators.reviews import get_latest_calls

REPLY_DDL = """endpoint string, reply string, error string, latency_ms bigint, input_tokens bigint,
    output_tokens bigint, invoked_at timestamp"""

# Takes a prompt and a token limit. Returns the reply, optionally with its input and output token counts.
Completion = Callable[
    [str, int], str | None | tuple[str | None, int | None, int | None]
]


@dataclass(frozen=True)
class FlushPolicy:
    """Flush replies in batches of ``calls``, or of the number of calls completed in ``seconds`` if that is larger.

    Each write has a fixed overhead, which would dominate the runtime of a fast model with small batches.
    """

    calls: int = 2_000
    seconds: float = 30

    def next_portion(self, answered: int, elapsed: float) -> int:
        """Return the next batch size, given that ``answered`` calls in the last batch succeeded in ``elapsed`` seconds."""
        return max(self.calls, int(answered * self.seconds / elapsed))


class Model(Protocol):
    """Interface for models that generate replies to a DataFrame of prompts."""

    name: str
    # Maximum number of calls between writes, or an adaptive flush policy. None if calls cost nothing to repeat.
    calls_per_write: int | FlushPolicy | None

    def respond(self, prompts: DataFrame, key: str, max_tokens: int) -> DataFrame:
        """Return one row per ``key``, with the ``prompt`` column replaced by the columns of ``REPLY_DDL``."""


@dataclass(frozen=True)
class LiveModel:
    """Calls a completion function on the executors, once per prompt and at most ``concurrency`` at a time.

    Each call is timed and never retried; exceptions and responses of the wrong type are recorded in the row's
    ``error``. Recomputing the DataFrame repeats the calls, so persist the result before using it.
    """

    complete: Completion
    name: str
    concurrency: int = 4
    calls_per_write: int | FlushPolicy = FlushPolicy()

    def respond(self, prompts: DataFrame, key: str, max_tokens: int) -> DataFrame:
        schema = StructType(
            [*prompts.drop("prompt").schema, *StructType.fromDDL(REPLY_DDL)]
        )
        arrow_schema = to_arrow_schema(schema)
        complete = self.complete
        name = self.name

        def sanitize_utf8(text: str | None) -> str | None:
            return None if text is None else text.encode(errors="replace").decode()

        def validate_token_count(token_count: int | None) -> int | None:
            return (
                None
                if token_count is None
                else pa.scalar(token_count, pa.int64()).as_py()
            )

        def invoke_model(prompt: str) -> dict:
            result = {"endpoint": name, "invoked_at": datetime.now(timezone.utc)}
            start_time = time.perf_counter()
            try:
                response = complete(prompt, max_tokens)
                reply, input_tokens, output_tokens = (
                    response if isinstance(response, tuple) else (response, None, None)
                )
                result.update(
                    reply=sanitize_utf8(reply),
                    input_tokens=validate_token_count(input_tokens),
                    output_tokens=validate_token_count(output_tokens),
                )
            except Exception as exc:
                result.update(error=sanitize_utf8(str(exc)))
            return {
                **result,
                "latency_ms": int((time.perf_counter() - start_time) * 1000),
            }

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    {**row, **invoke_model(row["prompt"])} for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return prompts.repartition(self.concurrency, key).mapInArrow(
            process_batches, schema
        )


@dataclass(frozen=True)
class RecordedModel:
    """Replays the latest recorded call for each run or question. If none exists, the reply and timings are null."""

    calls: DataFrame
    name: str = "recorded"
    calls_per_write: None = None

    def respond(self, prompts: DataFrame, key: str, max_tokens: int) -> DataFrame:
        recorded_replies = get_latest_calls(self.calls, key).select(
            key, *StructType.fromDDL(REPLY_DDL).fieldNames()
        )
        return (
            prompts.drop("prompt")
            .join(recorded_replies, key, "left")
            .fillna({"endpoint": self.name})
        )
