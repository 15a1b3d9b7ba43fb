"""The stages are run on documents with planted faults. The rude word here is made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runaudit.llm import byte_pairs, queries
from runaudit.llm.frames import stored
from tests.llm.texts import EDGE_CASE_ROWS, generate_unique_text, sort_rows

QUERIES = [
    queries.scan_secrets,
    queries.grade_quality,
    queries.find_personal_data,
    queries.nearest_neighbours,
    queries.encode_byte_pairs,
    queries.jaccard_components,
    queries.remove_repeated_text,
    queries.remove_boilerplate_lines,
    queries.score_toxicity,
    queries.find_benchmark_overlap,
    corpus_pipeline.run,
]


def write_input_tables(spark, folder, docs, labels=(), items=()):
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return str(folder)


def test_each_stage_removes_its_fault_and_nothing_else(spark, docs_of, tmp_path):
    clean = [(number, generate_unique_text(number, 60)) for number in range(200)] + [
        (400, generate_unique_text(400, 40_000))
    ]
    with_footers = [
        (number, text + "\nAll rights reserved" * (number < 10))
        for number, text in clean
    ]
    toxic = [
        (number, f"{generate_unique_text(number, 60)} zworblax")
        for number in range(200, 240)
    ]
    only_footer = (300, " all rights RESERVED\n")
    near_copy = (301, generate_unique_text(0, 60) + " more")
    leak = (302, f"{generate_unique_text(302, 30)} {generate_unique_text('item', 10)}")
    labels = [(number, 1, int(number >= 200)) for number in range(235)]
    docs = docs_of(
        [*with_footers, *toxic, only_footer, near_copy, leak, *EDGE_CASE_ROWS]
    )
    folder = write_input_tables(
        spark, tmp_path, docs, labels, [(1, generate_unique_text("item", 25))]
    )
    survivors = [
        [*with_footers, only_footer, near_copy, leak, *EDGE_CASE_ROWS],
        [*clean, near_copy, leak, *EDGE_CASE_ROWS],
        [*clean, leak, *set(EDGE_CASE_ROWS)],
        [*clean, *set(EDGE_CASE_ROWS)],
    ]

    docs = queries.read(spark, folder, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, survivors):
        schema = docs.schema
        docs = stored(stage(spark, docs, folder))
        assert docs.schema == schema
        found = docs.select("doc_id", "text", "n_chars", "n_lines").collect()
        wanted = [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ]
        assert sort_rows(found) == sort_rows(wanted)
    tokens = (
        corpus_pipeline.tokenize(spark, docs, folder)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in survivors[-1]
    ]
    assert sort_rows(tokens) == sort_rows(digests)


def test_the_vocabulary_is_not_spelled_out_in_the_plans_that_a_session_keeps(spark):
    ranks = byte_pairs.read_ranks(queries.VOCABULARY)
    docs = spark.newSession().createDataFrame(
        [(1, "Grüße, world")], "doc_id long, text string"
    )
    for _ in range(2):
        tokens = queries.with_token_digests(byte_pairs.encode(docs, ranks), ranks)
        assert len(tokens._jdf.queryExecution().executedPlan().toString()) < 50_000
        assert (
            tokens.first().decoded_sha256
            == hashlib.sha256("Grüße, world".encode()).hexdigest()
        )


@pytest.fixture(scope="module")
def empty_dir(spark, docs_of, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("empty"), docs_of([]))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_an_empty_result(spark, empty_dir, query, side_by_side):
    def check(query):
        assert query(spark, empty_dir).collect() == []

    side_by_side(check)
