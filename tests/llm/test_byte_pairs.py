"""Test the BPE encoder against tiktoken and the decoder against the original bytes."""

import hashlib
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from runaudit.llm import byte_pairs, hashing, queries
from runaudit.llm.pretokenizer import SPLIT_PATTERN, Pretokenizer
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_random_texts,
    generate_unique_text,
    sort_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(queries.VOCABULARY)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_pretokenizer_matches_split_regex():
    fragments = [*"  \n\t\x00\x1c\x85\xa0\u2003'''strevmldS!é한😀٣½1", "'re", "'ll"]
    texts = [text for _, text in generate_random_texts(fragments, 20_000, 12)]
    words, word_counts = Pretokenizer().split(pa.array(texts))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert word_counts.tolist() == list(map(len, expected))
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]


def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    docs_of, ranks, monkeypatch
):
    monkeypatch.setattr(hashing, "SLICE_BYTES", 2000)
    monkeypatch.setattr(byte_pairs, "BLOCK_DOCUMENTS", 100)
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0 　'a!é한😀٣½",
        "'s",
        "'LL",
        "the",
        "ing",
        "aaa",
        "123",
        "<|endoftext|>",
    ]
    limit = byte_pairs.MAX_FOLD_WORD_BYTES
    long_words = [
        char * size for char in "a= " for size in (limit - 1, limit, limit + 1, 5000)
    ]
    long_words += [
        generate_unique_text(1, 3000).replace(" ", ""),
        generate_unique_text(2, 40_000),
    ]
    rows = [
        *generate_random_texts(fragments, 600, 30),
        *EDGE_CASE_ROWS,
        *enumerate(long_words, 1000),
    ]

    encoded_df = byte_pairs.encode(docs_of(rows), ranks)
    actual = encoded_df.withColumn(
        "decoded", byte_pairs.decode(F.col("token_ids"), ranks)
    ).collect()
    encode = make_reference_encoder(ranks)
    assert sort_rows(actual) == sort_rows(
        (doc_id, encode(text), (text or "").encode()) for doc_id, text in rows
    )


def test_rank_ties_merge_leftmost_pair(docs_of):
    ranks = BYTE_RANKS | {b"aa": 256, b"yz": 257, b"xyz": 258}
    encoded_df = byte_pairs.encode(
        docs_of([(1, "aaa"), (2, "xyz"), (3, "xyzz")]), ranks
    )
    assert dict(encoded_df.collect()) == {
        1: [256, ord("a")],
        2: [258],
        3: [258, ord("z")],
    }


def test_multilingual_encoding_matches_tiktoken(docs_of):
    multilingual_ranks = byte_pairs.read_ranks("byte_bpe_multi_50k.tiktoken")
    rows = generate_random_texts(
        ["안녕", "하세요", "привет", "größe", "日本語", "é", " ", "."], 200, 20
    )
    encode = make_reference_encoder(multilingual_ranks)
    assert dict(byte_pairs.encode(docs_of(rows), multilingual_ranks).collect()) == {
        doc_id: encode(text) for doc_id, text in rows
    }


def test_decode_skips_unknown_token_ids(spark):
    token_ids_df = spark.createDataFrame(
        [([0, None, 7, -1, 1],), (None,)], "ids array<int>"
    )
    decoded_df = token_ids_df.select(
        byte_pairs.decode(F.col("ids"), {b"\xc3": 0, b"\xa9": 1})
    )
    assert decoded_df.collect() == [(b"\xc3\xa9",), (None,)]


def test_decodes_and_packs_all_tokens_including_invalid_utf8_without_python_udfs(
    spark, ranks, capsys
):
    token_ids = F.array("id", "id")
    actual_df = spark.range(len(ranks)).select(
        "id", byte_pairs.decode(token_ids, ranks).alias("bytes")
    )
    actual_df = actual_df.withColumn("packed", byte_pairs.packed(token_ids, ranks))
    expected = [
        (rank, token * 2, struct.pack("<2I", rank, rank))
        for token, rank in ranks.items()
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    actual_df.explain()
    assert "EvalPython" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("vocabulary", "reason"),
    [({b"a": 0}, "every byte"), (BYTE_RANKS | {b"xyz": 256}, "own bytes")],
)
def test_rejects_invalid_bpe_vocabulary(docs_of, vocabulary, reason):
    with pytest.raises(ValueError, match=reason):
        byte_pairs.encode(docs_of([]), vocabulary)


def test_query_reports_digests_of_token_ids_and_bytes(
    spark, sample_dir, sample_rows, ranks
):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        token_ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sort_rows(
        queries.encode_byte_pairs(spark, sample_dir).collect()
    ) == sort_rows(expected)
