"""Sample corpus fixtures."""

import pyarrow.parquet as pq
import pytest

from afterward.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def texts(small_dir) -> dict[int, str | None]:
    """Return the smallest sample's texts by ID, plus edge cases and one very long text with negative IDs."""
    table = pq.read_table(f"{small_dir}/documents.parquet")
    sample_texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    return sample_texts | {
        -1 - i: text
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 0)])
    }


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, texts, tmp_path_factory) -> str:
    """Create a data directory with ``texts`` as the documents table, plus the sample benchmark table."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "sample", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    create_small_dataframe(spark, rows, schema).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/benchmark.parquet"), data_dir / "benchmark.parquet"
    )
    return str(data_dir)
