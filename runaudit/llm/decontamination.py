"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by keeping the minimum of every ``w`` consecutive word k-gram hashes.
Two texts that share ``k + w - 1`` consecutive words then share a fingerprint at the same offset in those words, so
joining on fingerprints has no false negatives. Each candidate match is verified and extended by comparing the
surrounding words, which removes false positives. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    broadcast_if_small,
    select_corpus_columns,
    bind_once,
    stored,
    text,
)
from runaudit.operators.relational import lookup_join, union_all
from runaudit.session import staging

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPANS_DDL = "array<struct<start: int, end: int>>"


class WinnowingScheme(NamedTuple):
    """Winnowing parameters: hash k-grams of ``gram`` words and detect every match of at least ``guarantee`` words."""

    guarantee: int
    gram: int

    @property
    def width(self) -> int:
        """The number of consecutive hashes from which one fingerprint is selected."""
        return self.guarantee - self.gram + 1


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Annotate each document with its overlap with the items (``item_id``, ``text``) in ``benchmark``.

    A word is contaminated if it is part of a match of ``window`` consecutive words of an item, or of a whole item
    shorter than that. Only A-Z are lower-cased. Adds ``spans`` (ranges of contaminated words, as zero-based word
    offsets, end exclusive), their total length ``n_hit``, and the distinct ``item_ids`` as sorted strings.
    Texts without words never match. An item with a null id still matches but is omitted from ``item_ids``.

    Null texts are treated as empty, and long texts are not truncated. Null ids and duplicate rows are annotated like
    any others, and duplicate item ids are listed once. Existing output columns are replaced. Either input may be empty.
    """
    defaults = {
        "spans": F.array().cast(SPANS_DDL),
        "n_hit": F.lit(0),
        "item_ids": F.array().cast("array<string>"),
    }
    annotated = join_annotations(docs, _compute_overlaps(docs, benchmark, window))
    return annotated.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_overlap`` would find a match, leaving the rest unchanged."""
    return join_annotations(
        docs,
        _compute_overlaps(docs, benchmark, window).select(*DOCUMENT_KEY),
        "left_anti",
    )


def winnow_fingerprints(words: Column, scheme: WinnowingScheme) -> Column:
    """Return the ``fingerprint`` and starting word offset (``place``) of each k-gram selected by winnowing."""

    def hash_kgram(pos: Column) -> Column:
        return F.xxhash64(
            F.lit(scheme.guarantee),
            *(words[pos + offset] for offset in range(scheme.gram)),
        )

    def select_fingerprints(hashes: Column) -> Column:
        # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
        minima = F.transform(
            hashes, lambda value, pos: F.shiftleft(value, 32).bitwiseOR(pos)
        )
        width = 1
        while width < scheme.width:
            shift = min(width, scheme.width - width)
            minima = _shifted_min(minima, shift)
            width = width + shift
        positions = F.transform(
            F.array_distinct(minima),
            lambda value: value.bitwiseAND((1 << 31) - 1).cast("int"),
        )
        return F.transform(
            positions,
            lambda pos: F.struct(hashes[pos].alias("fingerprint"), pos.alias("place")),
        )

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - scheme.gram), hash_kgram)
    return F.when(
        F.size(words) >= scheme.guarantee, bind_once(hashes, select_fingerprints)
    ).otherwise(F.array())


def _shifted_min(values: Column, shift: int) -> Column:
    """Return ``min(values[i], values[i + shift])`` for every ``i`` where both indices are in bounds."""

    def pairwise_min(array: Column) -> Column:
        length = F.size(array) - shift
        return F.zip_with(
            F.slice(array, 1, length),
            F.slice(array, shift + 1, length),
            lambda a, b: F.least(a, b),
        )

    return bind_once(values, pairwise_min)


def _lowercase_words() -> Column:
    """Tokenise ``text`` for hashing. Unicode lower-casing is much faster than A-Z only and can only add candidates.

    Greek capital sigma is the only letter whose lower case depends on context, so its two forms are normalised to one.
    """
    return F.regexp_extract_all(
        F.replace(F.lower("text"), F.lit("ς"), F.lit("σ")), F.lit(WORD_PATTERN), 0
    )


def _with_context(seeds: Column, window: int) -> Column:
    """Add a ``context`` to each seed: the exact words within ``window - 1`` positions, null-padded beyond the text."""

    def add_context(words: Column, seed: Column) -> Column:
        positions = F.sequence(seed.place - (window - 1), seed.place + (window - 1))
        return seed.withField(
            "context", F.transform(positions, lambda pos: F.get(words, pos))
        )

    exact_words = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
    return bind_once(
        exact_words,
        lambda words: F.transform(seeds, lambda seed: add_context(words, seed)),
    )


def _scheme_for_length(length: int, window: int) -> WinnowingScheme:
    """Choose the scheme for a match length. Short lengths round down to a power of two to limit the scheme count."""
    guarantee = window if length == window else 1 << length.bit_length() - 1
    return WinnowingScheme(guarantee, min(guarantee, max(3, guarantee // 2)))


def _build_item_seeds(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[WinnowingScheme]]:
    """Return the item fingerprints with their context and minimum match length (``needed``), and the schemes used."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        text().alias("text"),
        F.least(word_count(), F.lit(window)).alias("needed"),
    )
    lengths_by_scheme: dict[WinnowingScheme, list[int]] = {}
    for length in {
        window,
        *(row.needed for row in items.select("needed").distinct().collect()),
    } - {0}:
        lengths_by_scheme.setdefault(_scheme_for_length(length, window), []).append(
            length
        )

    def build_seeds(scheme: WinnowingScheme) -> DataFrame:
        seeds = _with_context(
            bind_once(
                _lowercase_words(), lambda words: winnow_fingerprints(words, scheme)
            ),
            window,
        )
        return items.filter(F.col("needed").isin(lengths_by_scheme[scheme])).select(
            "item_id", "needed", F.inline(seeds)
        )

    item_seeds = (
        union_all(map(build_seeds, lengths_by_scheme))
        .drop("place")
        .withColumnRenamed("context", "item_context")
    )
    return item_seeds.distinct(), sorted(lengths_by_scheme)


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Compute and materialise the overlap annotations of the contaminated documents."""
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_corpus_columns(docs)
    with staging(docs.sparkSession) as stage:
        item_seeds, schemes = _build_item_seeds(benchmark, window)
        item_seeds = stage(item_seeds)
        item_fingerprints = broadcast_if_small(
            stage(item_seeds.select("fingerprint").distinct())
        )

        # The first pass finds candidate documents by hash alone. The second compares words for those candidates only.
        doc_fingerprints = bind_once(
            _lowercase_words(),
            lambda words: F.concat(
                *(winnow_fingerprints(words, scheme) for scheme in schemes)
            ),
        )
        matched = lookup_join(
            texts.select(*DOCUMENT_KEY, F.inline(doc_fingerprints)),
            item_fingerprints,
            "fingerprint",
            "left_semi",
        )
        candidates = stage(
            matched.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(F.struct("fingerprint", "place")).alias("seeds")
            )
        )
        doc_seeds = join_annotations(texts, candidates, "inner").select(
            *DOCUMENT_KEY, F.inline(_with_context(F.col("seeds"), window))
        )
        hits = _extend_matches(
            lookup_join(
                doc_seeds, broadcast_if_small(item_seeds), "fingerprint", "inner"
            ),
            window,
        )
        return stored(_summarise_hits(hits))


def _extend_matches(pairs: DataFrame, window: int) -> DataFrame:
    """Extend each seed match in both directions while the words match, keeping spans of at least ``needed`` words."""
    word_matches = F.zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: F.coalesce(doc_word == item_word, F.lit(False)),
    )

    def count_leading_matches(flags: Column) -> Column:
        return (F.array_position(F.array_append(flags, False), False) - 1).cast("int")

    start = F.col("place") - count_leading_matches(
        F.reverse(F.slice(word_matches, 1, window - 1))
    )
    end = F.col("place") + count_leading_matches(F.slice(word_matches, window, window))
    return pairs.withColumns({"start": start, "end": end}).filter(
        F.col("end") - F.col("start") >= F.col("needed")
    )


def _summarise_hits(hits: DataFrame) -> DataFrame:
    def merge_into_spans(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1),
        )
        ends = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    hit_positions = hits.select(
        *DOCUMENT_KEY,
        "item_id",
        F.explode(F.sequence("start", F.col("end") - 1)).alias("word"),
    )
    return hit_positions.groupBy(*DOCUMENT_KEY).agg(
        bind_once(F.sort_array(F.collect_set("word")), merge_into_spans).alias("spans"),
        F.size(F.collect_set("word")).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
