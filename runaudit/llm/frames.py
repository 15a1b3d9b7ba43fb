"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.session import hadoop_path, new_scratch_path

# Composite document key: the id, plus a content hash that distinguishes different texts with the same id.
DOCUMENT_KEY = ("doc_id", "version")
MAX_BROADCAST_BYTES = 32 << 20


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_corpus_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``version``, ``text`` and ``extra_columns`` to avoid collisions with internal columns."""
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "version": F.xxhash64(text()),
        "text": text(),
        **extra_columns,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch storage and read them back, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession, "corpus")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcast if it is small both on disk and decoded. Larger ones use a shuffle join."""
    files = df.inputFiles()
    if files:
        file_system, first_path = hadoop_path(df.sparkSession, files[0])
        if (
            file_system.getContentSummary(first_path.getParent()).getLength()
            > MAX_BROADCAST_BYTES
        ):
            return df
    decoded_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(df) if decoded_bytes <= MAX_BROADCAST_BYTES else df


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame, how: str = "left", sparse: bool = True
) -> DataFrame:
    """Join materialised ``doc_annotations``, with at most one row per document, to ``docs``.

    If ``sparse`` is set, annotations are broadcast when small enough, to avoid shuffling the texts. Annotation
    columns replace columns of the same name in ``docs``.
    """
    id_alias, version_alias = (
        unique_column_name(docs, f"noted_{name}") for name in DOCUMENT_KEY
    )
    added_columns = [
        name for name in doc_annotations.columns if name not in DOCUMENT_KEY
    ]
    hinted = (
        broadcast_if_small(doc_annotations) if sparse else doc_annotations.hint("merge")
    )
    renamed = hinted.withColumnsRenamed({"doc_id": id_alias, "version": version_alias})
    join_condition = F.col("doc_id").cast("long").eqNullSafe(F.col(id_alias)) & (
        F.xxhash64(text()) == F.col(version_alias)
    )
    return (
        docs.drop(*added_columns)
        .join(renamed, join_condition, how)
        .drop(id_alias, version_alias)
    )
