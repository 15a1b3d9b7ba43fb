"""Test helpers for generating synthetic text and comparing rows regardless of order."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

# Covers nulls, blank text, a duplicate row and a duplicate ID with different text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "no id"),
    *[(9004, "twice")] * 2,
    (9004, "else"),
]


def generate_unique_text(seed: int | str, num_words: int) -> str:
    """Generate random words from a seed. In practice, texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def generate_random_texts(
    fragments: Sequence[str], count: int, max_fragments: int, separator: str = ""
) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows by joining random fragments to exercise edge cases at their boundaries."""
    rng = random.Random(count)
    return [
        (
            doc_id,
            separator.join(rng.choices(fragments, k=rng.randint(0, max_fragments))),
        )
        for doc_id in range(count)
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
