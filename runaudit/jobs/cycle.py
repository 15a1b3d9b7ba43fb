"""One audit cycle: the watcher followed by the analyzer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import datetime

from runaudit.jobs import watcher
from runaudit.jobs.analyzer import Analyzer
from runaudit.sources.store import Store
from runaudit.sources.tables import Table


def run_cycle(
    store: Store, analyzer: Analyzer, now: datetime, stop_after: Table | None = None
) -> list[Table]:
    """Enqueue new runs and generate reports for all open requests. Return the tables written, in order.

    ``stop_after`` ends the cycle once that table has been written. All progress is persisted in the
    tables, so after a stop or a crash the next cycle neither skips a run nor analyzes one twice.
    """

    def run_steps() -> Iterator[Table]:
        yield from watcher.poll_in_steps(store, now)
        yield from analyzer.analyze_in_steps(store, now)

    written_tables = []
    with closing(run_steps()) as writes:
        for table in writes:
            written_tables.append(table)
            if table == stop_after:
                break
    return written_tables
