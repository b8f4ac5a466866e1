"""Tests that each pipeline stage handles its target documents and passes all others through unchanged."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from afterward.llm.decontamination import REMOVAL_MARKER
from afterward.llm.queries import PACKING_VOCABULARY
from afterward.llm.secret_scan import REDACTION_MARKER
from afterward.llm.tokenizing import get_tokenizer_path
from afterward.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = generate_text(25, 100)
CLEAN_DOCS = {
    None: generate_text(50, 0),
    1: generate_text(200, 1),
    2: generate_text(30_000, 2),
}
LOW_QUALITY_DOCS = {10: None, 11: "", 12: "### " * 40}
DUPLICATE_DOCS = {20: CLEAN_DOCS[1], 21: CLEAN_DOCS[1] + " and a little more"}
CONTAMINATED_DOCS = {
    30: f"{generate_text(60, 30)}. {BENCHMARK_QUESTION}? {generate_text(60, 31)}",
    31: BENCHMARK_QUESTION,
}
# The password is a fake test value.
DOCS_WITH_SECRETS = {40: f"{generate_text(60, 40)} password = 'correct-horse'"}


def write_corpus(spark, data_dir, rows) -> list[tuple[str, str]]:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_hit", "n_words", "redacted_text", "component_id", "length"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.dtypes


def test_stages_remove_bad_content_and_pack_clean_documents_intact(spark, tmp_path):
    input_dtypes = write_corpus(
        spark,
        tmp_path,
        [
            *(
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | DOCS_WITH_SECRETS
            ).items(),
            (1, CLEAN_DOCS[1]),
        ],
    )
    pieces = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    )

    decontaminated = {
        30: CONTAMINATED_DOCS[30].replace(BENCHMARK_QUESTION, REMOVAL_MARKER)
    }
    redacted = {40: DOCS_WITH_SECRETS[40].replace("correct-horse", REDACTION_MARKER)}
    expected = [
        CLEAN_DOCS | remaining
        for remaining in (
            DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS,
            CONTAMINATED_DOCS | DOCS_WITH_SECRETS,
            decontaminated | DOCS_WITH_SECRETS,
            decontaminated | redacted,
        )
    ]
    for (stage_name, _), texts in zip(corpus_pipeline.STAGES, expected):
        rows = pq.read_table(tmp_path / "stages" / stage_name).to_pylist()
        assert (
            spark.read.parquet(str(tmp_path / "stages" / stage_name)).dtypes
            == input_dtypes
        )
        assert {row["doc_id"]: row["text"] for row in rows} == texts
        assert len(rows) == len(texts) + (stage_name == "quality_rules")
        assert all(
            row["n_chars"] == len(row["text"])
            and set(list(row.values())[3:]) == {"mine"}
            for row in rows
        )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    for doc_id, text in expected[-1].items():
        doc_pieces = sorted(
            (row["piece"], row["token_ids"])
            for row in pieces
            if row["doc_id"] == doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in doc_pieces), "<u4")
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
