"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve
the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm.decontamination import find_contamination
from afterward.llm.near_dedup import drop_near_duplicates
from afterward.llm.packing import tokenize_and_split, pack_pieces
from afterward.llm.quality import apply_quality_rules
from afterward.llm.queries import PACKING_END_ID, PACKING_VOCABULARY
from afterward.llm.secret_scan import find_secrets
from afterward.llm.tables import read_corpus_table
from afterward.llm.tokenizing import get_tokenizer_path
from afterward.session import build_session
from afterward.sources.scratch import new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_quality_rules(_wrap_in_struct(docs)).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Rows with no ID or no words are always kept."""
    return drop_near_duplicates(_wrap_in_struct(docs)).select("row.*")


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Other rows are unchanged."""
    contamination_df = find_contamination(
        _wrap_in_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(
        contamination_df.filter("n_hit = 0 OR n_hit < n_words"), "decontaminated_text"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return _unwrap_with_text(find_secrets(_wrap_in_struct(docs)), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and sequence position. Null text yields only the EOS token."""
    return pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as a new Parquet table named after its stage."""
    output_root = output_dir or new_scratch_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy the input row into a struct, so columns added by operators cannot overwrite the originals."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_with_text(wrapped_df: DataFrame, text_col: str) -> DataFrame:
    """Flatten the row struct, taking ``text`` from ``text_col`` and updating ``n_chars`` where the text changed."""
    row = F.col("row").withField("text", F.col(text_col))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        n_chars = F.when(
            F.col(text_col) != F.col("text"), F.length(text_col)
        ).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return wrapped_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output-dir", required=True, help="a new folder, which gets a table per stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
