"""Queries that run each operator on a full table with production settings. Most return counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm.chat import format_conversations, parse_turns, extract_loss_text
from afterward.llm.decontamination import find_contamination
from afterward.llm.near_dedup import near_duplicate_groups
from afterward.llm.packing import tokenize_and_split, pack_pieces
from afterward.llm.quality import METRICS, apply_quality_rules
from afterward.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from afterward.llm.sharding import assign_shards, write_shards
from afterward.llm.substring_dedup import remove_repeated_passages
from afterward.llm.tables import read_corpus_table
from afterward.llm.token_store import read_token_store, write_token_store
from afterward.llm.tokenizing import get_tokenizer_path
from afterward.llm.warc import recover_archives, write_archives
from afterward.sources.scratch import new_scratch_dir

STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1

# The pages table has no capture timestamp.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), report=METRICS
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id", *METRICS, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each document's text and removed spans."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        ((F.size("removed_spans") > 0) | (F.col("shared_bytes") > 0)).alias(
            "has_repeats"
        ),
        "shared_bytes",
        F.size("removed_spans").cast("bigint").alias("n_removed_spans"),
        F.zeroifnull(F.length("text") - F.length("deduplicated_text"))
        .cast("bigint")
        .alias("n_removed_chars"),
        _serialize_spans(F.col("removed_spans"), "start", "end").alias("removed_spans"),
        F.col("deduplicated_text").alias("text"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation formatted as training text, with the spans of the assistant turns."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the formatted output.

    Hashing needs its entire input in a single value, so unlike formatting, each conversation must fit in one value.
    """

    def compute_digests(lines: Column, loss_text: Column) -> Column:
        return F.struct(
            F.sha2(lines, 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
        )

    formatted = F.col("formatted")
    is_single_segment = F.col("whole")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed_cols = {
        "lines": F.array_join(lines, ""),
        "loss": extract_loss_text(formatted, F.col("loss_spans")),
    }
    segments = (
        format_conversations(turns)
        .withColumn("turns", parse_turns(formatted))
        .withColumns(parsed_cols)
    )
    # Only multi-segment conversations have their text shuffled again.
    conversations = segments.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.max(
            F.when(is_single_segment, compute_digests(F.col("lines"), F.col("loss")))
        ).alias("digests"),
        F.sort_array(
            F.collect_list(
                F.when(~is_single_segment, F.struct("segment", *parsed_cols))
            )
        ).alias("segments"),
    )
    multi_segment_digests = compute_digests(
        *(F.array_join(f"segments.{name}", "") for name in parsed_cols)
    )
    with_digests = conversations.withColumn(
        "digests", F.coalesce("digests", multi_segment_digests)
    )
    return with_digests.select("conv_id", "n_turns", "digests.*", "formatted_chars")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the token store ``tokens``, read it back and return their offsets and checksums."""
    store_dir = f"{output_dir or new_scratch_dir(spark)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs,
        store_dir,
        get_tokenizer_path(STORE_VOCABULARY, tokenizer_dir),
        STORE_END_ID,
    )
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a deterministic shuffle balanced by row count.

    If ``output_dir`` is set, also write the documents to its ``shards`` directory in shuffled order.
    """
    sharded = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards, seed
    )
    if output_dir:
        write_shards(sharded, f"{output_dir}/shards")
    encoded = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(encoded).cast("bigint") + 1).alias("size"),
        F.crc32(encoded).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's checksum and position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), PACKING_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard threshold 0.75) and whether it is kept."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write all pages to ``archives``, read them back and summarize each record. Gaps are logged to ``quarantine``."""
    base_dir = output_dir or new_scratch_dir(spark)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{base_dir}/archives", date
    )
    is_revisit = F.col("record_type") == "revisit"
    stated_digest = F.substring_index("stated_digest", ":", -1)
    return recover_archives(
        spark, f"{base_dir}/archives", f"{base_dir}/quarantine"
    ).select(
        "page_id",
        F.when(is_revisit, F.col("stated_bytes"))
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, stated_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secret_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("secret_spans", lambda span: span.kind != RANDOM_KIND)
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(_serialize_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _serialize_spans(F.col("secret_spans"), "kind", "start", "end").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def _serialize_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
