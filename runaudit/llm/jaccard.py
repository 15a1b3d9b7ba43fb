"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

With ``A`` the document-by-shingle incidence matrix, ``A A'`` holds all overlaps. Only the blocks of it in which
a pair can reach the threshold are computed:

1. Documents with the same set become one row.
2. Columns are ordered from rare to common. Two linked rows must meet within a leading part of each, whose
   length follows from the row's size (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
   That part is first taken too long, by estimated counts, and then cut down by the exact lengths of its columns.
3. Over the short leading columns, overlap counts are accumulated pair by pair, and pairs that the rest of their
   rows could not lift to the threshold are discarded. The rows of a crowded column form a block instead.
4. Surviving pairs join blocks too, and each block's whole rows are multiplied in tiles of bounded size.

Words are split at ASCII white space, with A-Z lower-cased, and shingles are compared by a 64-bit hash. A text
with fewer words than a shingle has is one shingle; a text without words has none and links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.llm.components import connected_components
from runaudit.llm.counters import count_cells
from runaudit.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    broadcast_if_small,
    select_corpus_columns,
    stored,
    unique_column_name,
)
from runaudit.llm.hashing import to_list_array, slice_batches
from runaudit.llm.incidence import local_component_roots, overlap_counts, shingle_sets
from runaudit.operators.relational import lookup_join, union_all, with_membership_flag
from runaudit.session import Stage, staging

# Shingles are ranked by 2 ** 22 shared counters. Any fixed order gives the same links; a good one saves work.
SKETCH_BITS = 22
# Leading columns beyond the necessary ones, so that one or two chance meetings never keep a pair alive.
SPARE_COLUMNS = 2
# One in so many of a row's other columns is taken along at first, so that it can shed as many that prove common.
RESERVE_EVERY = 9
# A column with more rows than this is crowded, and its pairs are never listed.
MAX_SHORT_COLUMN_LENGTH = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents link if their sets of shingles of ``words`` words share ``percent`` of their union.

    A tile holds about ``tile_rows`` rows or ``tile_shingles`` shingles. These sizes don't affect the result.
    """

    words: int = 5
    percent: int = 80
    tile_rows: int = 512
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies between 1 and 100 percent"
            )

    def reached(self, overlap, size, other_size):
        """Whether sets of these sizes link, for columns and arrays alike."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def trailing(self, size: int) -> int:
        """How many of a set's shingles are left out of its leading part in the end: too few to make a link."""
        return max((self.percent * size + 99) // 100 - 1 - SPARE_COLUMNS, 0)


class SimilarityGraph(NamedTuple):
    """Every link, stated between classes of documents with equal sets. A class is named by its smallest id."""

    membership: DataFrame
    pairs: DataFrame


def find_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    That id is null only where the whole component has no other. Two texts under one id are not linked by it.
    Texts are read whole, a pair exactly at the threshold links, and a null or empty text is its own component.
    Repeated rows each get their result, further columns are ignored, and an empty table gives no rows.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One unchanged row of each component, that with the smallest id, and all rows without words.

    A null id comes last, texts under one id are ranked by their hash, and of repeated rows one stays.
    """
    rows = _assign_components(docs, similarity).filter("n_shingles > 0")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("version") == F.col("first.version")
    )
    verdicts = rows.groupBy(*DOCUMENT_KEY, "root", stays.alias("stays")).count()
    affected = stored(verdicts.filter("not stays or count > 1"))
    group = unique_column_name(docs, "group")
    repeated = stored(
        affected.filter("stays").select(*DOCUMENT_KEY, F.col("root").alias(group))
    )
    kept = join_annotations(docs, affected.select(*DOCUMENT_KEY), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.union(
        join_annotations(docs, repeated, "inner").dropDuplicates([group]).drop(group)
    )


def links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """``membership`` (``doc_id``, ``class_id``) for each row, and ``pairs`` (``class_id``, ``other_id``, ``jaccard``).

    A group of near copies has as many pairs as the square of its size; ``components`` avoids that cost.
    """
    with staging(docs.sparkSession) as stage:
        matrix = _IncidenceMatrix(docs, similarity, stage)
        classes = stage(
            matrix.members.groupBy("node", "n_shingles").agg(
                F.min("doc_id").alias("class_id")
            )
        )
        found = matrix.multiply(
            matrix.tile_pairs(matrix.blocks.withColumn("settled", F.lit(False))),
            spanning=False,
        )
        found = found.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "overlap"
        ).distinct()
        named = lookup_join(found, classes.toDF("a", "size", "one"), "a")
        named = lookup_join(named, classes.toDF("b", "other_size", "other"), "b")
        pairs = named.select(
            F.least("one", "other").alias("class_id"),
            F.greatest("one", "other").alias("other_id"),
            F.expr("overlap / (size + other_size - overlap)").alias("jaccard"),
        )
        return SimilarityGraph(
            stored(
                lookup_join(matrix.members, classes, "node").select(
                    "doc_id", "class_id"
                )
            ),
            stored(pairs),
        )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """A stored table of all rows with the ``root`` node and the ``first`` document of their component."""
    with staging(docs.sparkSession) as stage:
        matrix = _IncidenceMatrix(docs, similarity, stage)
        roots = connected_components(matrix.spanning_links(), stage)
        rows = lookup_join(matrix.members, roots, "node").withColumn(
            "root", F.coalesce("root", "node")
        )
        firsts = rows.groupBy("root").agg(
            F.min(F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)).alias(
                "first"
            )
        )
        return stored(
            lookup_join(rows, firsts, "root").select(
                *DOCUMENT_KEY, "n_shingles", "root", "first"
            )
        )


class _IncidenceMatrix:
    """The incidence matrix of a corpus, cut down to the blocks that can hold links.

    ``members`` gives each input row its ``node``, the matrix row of its set. ``blocks`` lists the nodes of each
    block, and ``texts`` holds a text for each of those nodes.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, stage: Stage
    ) -> None:
        self.similarity, self.stage = similarity, stage
        profiles = stage(
            _build_profiles(select_corpus_columns(docs), similarity).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        nodes = (
            profiles.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"))
        )
        members = lookup_join(profiles, nodes, "digest").withColumn(
            "node", F.coalesce("node", "row")
        )
        self.members = stage(members.select(*DOCUMENT_KEY, "n_shingles", "row", "node"))

        copies = broadcast_if_small(
            stage(self.members.filter("row <> node").select("row"))
        )
        rows = profiles.join(copies, "row", "left_anti").withColumnRenamed(
            "row", "node"
        )
        self.blocks = stage(
            _build_blocks(stage(_find_shared_entries(rows, similarity)), similarity)
        )

        carriers = (
            self.members.filter("row = node")
            .join(self.blocks, "node", "left_semi")
            .select(*DOCUMENT_KEY, "node")
        )
        texts = join_annotations(select_corpus_columns(docs), stage(carriers), "inner")
        self.texts = stage(texts.select("node", "text").dropDuplicates(["node"]))

    def spanning_links(self) -> DataFrame:
        """Links (``a``, ``b``) that connect exactly what all links connect.

        A block of several tiles is first multiplied with its most central row. The rows that link with it are
        settled: they need no comparing with each other, which makes a large group of near copies linear work.
        """
        large = self._tiled(self.blocks.withColumn("settled", F.lit(False))).filter(
            "tiles > 1"
        )
        centres = large.groupBy("block", "tiles").agg(
            F.min(F.struct("place", "node"))["node"].alias("node")
        )
        beside_each_tile = centres.select(
            "block", F.explode(F.sequence(F.lit(1), "tiles")), "node", F.lit(False)
        )
        sides = large.select("block", "tile", "node", F.lit(True).alias("left")).union(
            beside_each_tile
        )
        central = self.stage(
            self.multiply(sides.withColumn("other_tile", F.lit(0)), spanning=False)
        )

        rows = with_membership_flag(
            self.blocks,
            central.withColumnRenamed("a", "node"),
            ["block", "node"],
            "settled",
        )
        return central.union(
            self.multiply(self.tile_pairs(rows), spanning=True)
        ).select("a", "b")

    def tile_pairs(self, rows: DataFrame) -> DataFrame:
        """Deal the rows out to each pair of their block's tiles, except to pairs of two settled ones."""
        tiled = self.stage(self._tiled(rows))
        tiles = tiled.select("block", F.col("tile").alias("partner")).distinct()
        open_rows = lookup_join(tiled.filter("tile > 0"), tiles, "block", "inner")
        settled_rows = lookup_join(
            tiled.filter("tile < 0"), tiles.filter("partner > 0"), "block", "inner"
        )
        return open_rows.union(settled_rows).select(
            "block",
            F.greatest("tile", "partner").alias("tile"),
            "node",
            (F.col("tile") >= F.col("partner")).alias("left"),
            F.least("tile", "partner").alias("other_tile"),
        )

    def multiply(self, sides: DataFrame, spanning: bool) -> DataFrame:
        """The links in each pair of tiles with their ``overlap``, or else only a forest that spans them."""
        similarity = self.similarity

        def product(tiles: pa.Table) -> pa.Table:
            return _compute_tile_edges(tiles.sort_by("node"), similarity, spanning)

        pairs = lookup_join(sides, self.texts, "node", "inner").groupBy(
            "block", "tile", "other_tile"
        )
        return pairs.applyInArrow(product, "block long, a long, b long, overlap long")

    def _tiled(self, rows: DataFrame) -> DataFrame:
        """Number each block's ``tile``s from 1 upwards, and those of its settled rows from -1 downwards."""
        share = F.greatest(
            F.col("size") / self.similarity.tile_shingles,
            F.lit(1 / self.similarity.tile_rows),
        )
        needed = rows.groupBy("block", "settled").agg(
            F.ceil(F.sum(share.cast("decimal(18, 9)"))).alias("tiles")
        )
        number = F.pmod(F.xxhash64("node"), F.col("tiles")) + 1
        tiled = lookup_join(
            rows,
            needed.withColumn("tiles", F.col("tiles").cast("long")),
            ["block", "settled"],
        )
        return tiled.withColumn(
            "tile", F.when(F.col("settled"), -number).otherwise(number)
        )


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each row's set size, set digest and ``leading`` columns, of which the first ``n_rare`` are known to be rare."""

    def cells(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> (64 - SKETCH_BITS)).view(np.int64)

    def all_cells(rows: pa.RecordBatch) -> np.ndarray:
        return cells(np.concatenate(shingle_sets(rows["text"], similarity.words)))

    counts = count_cells(texts.select("text"), all_cells, 1 << SKETCH_BITS)
    rare_limit = 2 * np.median(counts) + 100
    counts = counts.astype(np.min_scalar_type(counts.max()))

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            sets = shingle_sets(rows["text"], similarity.words)
            leading = []
            n_rare = []
            for shingles in sets:
                frequencies = counts[cells(shingles)]
                rest = similarity.trailing(len(shingles))
                rarest = np.argsort(frequencies, kind="stable")[
                    : len(shingles) - rest + rest // RESERVE_EVERY
                ]
                leading.append(shingles[rarest].view(np.int64))
                n_rare.append(np.count_nonzero(frequencies[rarest] <= rare_limit))
            columns = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "leading": to_list_array(leading, np.int64),
                "n_rare": pa.array(n_rare, pa.int32()),
            }
            yield pa.record_batch({name: rows[name] for name in DOCUMENT_KEY} | columns)

    schema = "doc_id long, version long, n_shingles long, digest binary, leading array<long>, n_rare int"
    return texts.mapInArrow(profile, schema)


def _find_shared_entries(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The final leading entries whose column may have a second row, marked if that column is ``crowded``.

    Only columns whose counter bounds their length are gathered to be counted; the others rank as the longest.
    Each row then sheds its longest columns. A row that shares few, however large the corpus, is left with none.
    """
    entry = F.posexplode("leading").alias("place", "shingle")
    entries = rows.select("node", "n_rare", F.col("n_shingles").alias("size"), entry)
    rare = entries.filter("place < n_rare").withColumn(
        "rows", F.count("*").over(Window.partitionBy("shingle"))
    )
    shared = union_all([rare.filter("rows > 1"), entries.filter("place >= n_rare")])

    rest = F.greatest(
        F.ceil(F.col("size") * similarity.percent / 100) - 1 - SPARE_COLUMNS, F.lit(0)
    )
    longest_first = Window.partitionBy("node").orderBy(
        F.desc_nulls_first("rows"), F.desc("place")
    )
    ranked = shared.withColumns(
        {"rest": rest, "longest": F.row_number().over(longest_first)}
    )
    crowded = F.coalesce(F.col("rows") > MAX_SHORT_COLUMN_LENGTH, F.lit(True)).alias(
        "crowded"
    )
    kept = ranked.filter(F.col("longest") * RESERVE_EVERY > F.col("rest"))
    return kept.select("node", "size", "rest", "place", "shingle", crowded)


def _build_blocks(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sets of nodes such that the two ends of every link are together in at least one.

    Each crowded column and each surviving pair is a star around its smallest node, and a star goes to the block
    of the smallest hub that its own hub belongs to. A group of near copies so ends up in about one block.
    A node's ``place`` is how many rarer columns it has before a crowded one; the lower, the more central it is.
    """
    crowded = entries.filter("crowded")
    stars = lookup_join(
        crowded, crowded.groupBy("shingle").agg(F.min("node").alias("hub")), "shingle"
    )
    ends = F.array(
        F.struct("node", "size"),
        F.struct(F.col("other").alias("node"), F.col("other_size").alias("size")),
    )
    pairs = _find_candidate_pairs(entries.filter("not crowded"), similarity)
    pairs = pairs.select(F.col("node").alias("hub"), F.inline(ends)).withColumn(
        "place", F.col("size")
    )
    stars = stars.select("hub", "node", "size", "place").union(pairs)
    stars = stars.groupBy("hub", "node", "size").agg(F.min("place").alias("place"))
    homes = (
        stars.groupBy("node")
        .agg(F.min("hub").alias("block"))
        .withColumnRenamed("node", "hub")
    )
    return (
        lookup_join(stars, homes, "hub")
        .groupBy("block", "node", "size")
        .agg(F.min("place").alias("place"))
    )


def _find_candidate_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The product over the short columns, without the pairs that their sizes rule out.

    What two rows share outside their leading columns lies in the rest of one of them. A pair that also meets in
    a crowded column may be undercounted here, but is in that column's block.
    """
    ours = entries.select("shingle", "node", "size", "rest")
    size = F.col("size")
    other_size = F.col("other_size")
    meetings = ours.join(
        ours.toDF("shingle", "other", "other_size", "other_rest"), "shingle"
    ).filter("node < other")
    comparable = meetings.filter(
        similarity.reached(F.least(size, other_size), size, other_size)
    )
    rest = F.greatest("rest", "other_rest").alias("rest")
    counts = comparable.groupBy("node", "size", "other", "other_size", rest).count()
    return counts.filter(
        similarity.reached(F.col("count") + F.col("rest"), size, other_size)
    )


def _compute_tile_edges(
    tiles: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Multiply the left rows with the others, or with themselves if there are no others."""
    sets = [
        own
        for rows in slice_batches(tiles.to_batches())
        for own in shingle_sets(rows["text"], similarity.words)
    ]
    nodes = tiles["node"].to_numpy()
    sizes = np.array(list(map(len, sets)))
    on_left = tiles["left"].to_numpy()
    left = np.flatnonzero(on_left)
    right = left if on_left.all() else np.flatnonzero(~on_left)
    overlaps = overlap_counts([sets[row] for row in left], [sets[row] for row in right])
    linked = similarity.reached(overlaps, sizes[left, None], sizes[right])
    ours, theirs = np.nonzero(np.triu(linked, 1) if on_left.all() else linked)
    firsts = left[ours]
    seconds = right[theirs]
    shared = overlaps[ours, theirs]
    if spanning:
        roots = local_component_roots(len(nodes), firsts, seconds)
        firsts = np.flatnonzero(roots != np.arange(len(nodes)))
        seconds = roots[firsts]
        shared = pa.nulls(len(firsts), pa.int64())
    block = np.full(len(firsts), tiles["block"][0].as_py())
    return pa.table(
        {"block": block, "a": nodes[firsts], "b": nodes[seconds], "overlap": shared}
    )
