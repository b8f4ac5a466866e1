"""Tests that token files store the tokenizer's exact ids and support random access to individual documents."""

import zlib
from io import BytesIO
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from afterward.llm import queries, tokenizing
from afterward.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from afterward.llm.token_files import TokenFileWriter, read_documents
from afterward.llm.token_store import read_token_store, write_token_store
from afterward.llm.tokenizing import CachingTokenizer, get_tokenizer_path
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    words,
)

CHARACTERS = (
    "    \n\n\t\r\x1c\x85\xa0\u2003\u3000.,;:!?'<|>#$-_/()=0aZéΣİ漢\u0301\u0338\u0958"
)
FRAGMENTS = [
    *CHARACTERS,
    "'s",
    "'ll",
    "word",
    "42",
    "<|endoftext|>",
    "<|EndOfText|>",
    "J\u030c",
]
EDGE_CASE_WORDS = [
    "Plain",
    "İzmir",
    "Été",
    "ωмир",
    "a\u0958b",
    "J\u030c",
    "it's",
    "a-b",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def encode_per_document(
    tokenizer: CachingTokenizer, texts: list[str]
) -> list[list[int]]:
    ids, offsets = tokenizer.encode([text.encode() for text in texts], 7)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def build_token_file(
    tokens_by_doc: dict[int, list[int]], id_bytes: int = 2
) -> bytearray:
    sink = BytesIO()
    writer = TokenFileWriter(sink, id_bytes, level=3)
    for doc_id, ids in tokens_by_doc.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(sink.getvalue())


@pytest.mark.parametrize("vocabulary", [STORE_VOCABULARY, PACKING_VOCABULARY])
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    reference = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    cached = CachingTokenizer(reference.to_str())

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode_per_document(cached, texts) == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("odd_word", EDGE_CASE_WORDS)
def test_splits_at_word_boundaries_when_a_word_has_multiple_parts(odd_word):
    reference = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    cached = CachingTokenizer(reference.to_str())
    sequence = [*words(40, 1), odd_word, *words(40, 2)]

    # The second text reorders the same words, so every lookup is a cache hit.
    for text in (f" {' '.join(sequence)}", f" {' '.join(reversed(sequence))}"):
        assert encode_per_document(cached, [text]) == [
            [*reference.encode(text, add_special_tokens=False).ids, 7]
        ]


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    reference = Tokenizer.from_file(get_tokenizer_path(STORE_VOCABULARY))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode_per_document(CachingTokenizer(reference.to_str()), ["Yes, no."]) == [
        [*reference.encode("Yes, no.").ids, 7]
    ]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_standard_zstd_reader_decompresses_file_to_token_ids(id_bytes):
    max_id = 256**id_bytes - 1
    content = build_token_file({5: [1, max_id], -9: [3]}, id_bytes)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(BytesIO(content), read_across_frames=True)
        .read()
    )

    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == [1, max_id, 3]
    assert [
        (doc_id, start, ids.tolist())
        for doc_id, start, ids in read_documents(BytesIO(content))
    ] == [
        (5, 0, [1, max_id]),
        (-9, 2, [3]),
    ]


def test_corruption_is_detected_and_isolated_to_one_frame():
    content = build_token_file({1: [11, 12, 13, 14], 2: [21, 22]})
    content[12] ^= 1

    assert [ids.tolist() for *_, ids in read_documents(BytesIO(content), [1])] == [
        [21, 22]
    ]
    with pytest.raises(ValueError, match="frame 0"):
        list(read_documents(BytesIO(content)))
    for truncated in (content[:-1], content[:3]):
        with pytest.raises(ValueError, match="seek table"):
            list(read_documents(BytesIO(truncated)))


def test_documents_round_trip_with_correct_offsets(spark, corpus_dir, texts):
    reference = Tokenizer.from_file(get_tokenizer_path(STORE_VOCABULARY))
    start = 0
    actual = collect_by_id(queries.stored_tokens(spark, corpus_dir))

    assert actual.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        start += len(ids)


def test_multi_file_store_handles_edge_case_rows_and_filtered_reads(spark, tmp_path):
    rows = [
        (None, "lost"),
        (3, "twice"),
        (3, "twice"),
        *((doc_id, generate_text(60, doc_id)) for doc_id in range(10, 50)),
    ]
    store_dir = str(tmp_path / "a store")
    docs = with_conflicting_columns(documents(spark, rows), "file", "start")
    write_token_store(
        docs,
        store_dir,
        get_tokenizer_path(STORE_VOCABULARY),
        end_id=70_000,
        file_bytes=1000,
    )
    all_rows = sorted(
        collect_rows(read_token_store(spark, store_dir)), key=lambda row: row["start"]
    )
    requested_docs = documents(
        spark, [(3, None), (17, None), (17, None), (99, None), (None, None)]
    )

    assert [row["doc_id"] for row in all_rows] == [3, 3, *range(10, 50)]
    assert len(list(Path(store_dir, "frames").iterdir())) > 10
    assert all(np.frombuffer(row["token_ids"], "<u4")[-1] == 70_000 for row in all_rows)
    filtered_rows = sorted(
        collect_rows(read_token_store(spark, store_dir, requested_docs)),
        key=lambda row: row["start"],
    )
    assert filtered_rows == [row for row in all_rows if row["doc_id"] in (3, 17)]


def test_documents_with_same_id_are_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, [(1, generate_text(5, seed)) for seed in range(400)])
    write_token_store(
        docs, str(tmp_path), get_tokenizer_path(STORE_VOCABULARY), end_id=2
    )
    docs_per_file = [
        row["n_documents"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "files")))
    ]
    spans = sorted(
        (row["start"], row["n_tokens"])
        for row in collect_rows(read_token_store(spark, str(tmp_path), docs))
    )
    starts, lengths = np.array(spans).T

    assert sum(docs_per_file) == len(spans) == 400 and max(docs_per_file) < 100
    np.testing.assert_array_equal(starts, np.cumsum(lengths) - lengths)


def test_empty_table_produces_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(STORE_VOCABULARY),
        end_id=2,
    )
    assert collect_rows(read_token_store(spark, str(tmp_path))) == []
