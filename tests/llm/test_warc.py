"""Tests that pages round-trip through WARC archives and that intact records are recovered from corrupt files."""

import gzip
import random
from hashlib import sha256
from io import BytesIO
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterward.llm import queries
from afterward.llm.warc import recover_archives, scan_archives, write_archives
from afterward.llm.warc_records import Gap, Record, encode_record, recover_records
from afterward.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-05-01T00:00:00Z"

# The pages and the archive corruption are synthetic.
PAYLOADS = [
    f"<p>{generate_text(40, page_id)}\r\n\r\nWARC/1.1\r\n</p>".encode()
    + b"\x1f\x8b\x08"
    for page_id in range(6)
]
RECORDS = [
    encode_record(
        page_id,
        "http://example.org/",
        payload,
        len(payload),
        sha256(payload).hexdigest(),
        None,
        DATE,
    )
    for page_id, payload in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
CORRUPTION_STRATEGIES = st.floats(0, 1), st.integers(0, 900), st.binary(max_size=30)


def read_payloads_and_gaps(content: bytes) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(BytesIO(content)))
    spans = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [offset for offset, _ in spans] + [len(content)] == [
        0,
        *accumulate(length for _, length in spans),
    ]
    return [entry.payload for entry in entries if isinstance(entry, Record)], [
        entry for entry in entries if isinstance(entry, Gap)
    ]


@settings(max_examples=400, deadline=None)
@given(st.sampled_from([RECORDS, GZIP_MEMBERS]), *CORRUPTION_STRATEGIES)
def test_recovers_records_outside_corrupted_range(
    records, relative_offset, num_removed, inserted
):
    content = b"".join(records)
    bounds = pairwise([0, *accumulate(map(len, records))])
    start = int(relative_offset * len(content))
    intact = [
        payload
        for payload, (begin, end) in zip(PAYLOADS, bounds)
        if end <= start or begin >= start + num_removed
    ]
    payloads, _ = read_payloads_and_gaps(
        content[:start] + inserted + content[start + num_removed :]
    )
    assert set(intact) <= set(payloads) <= set(PAYLOADS)


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    *CORRUPTION_STRATEGIES,
    st.integers(1, 3000),
)
def test_split_reads_match_sequential_read(
    records, relative_offset, num_removed, inserted, split_bytes
):
    original = b"".join(records)
    start = int(relative_offset * len(original))
    content = original[:start] + inserted + original[start + num_removed :]
    splits = [
        recover_records(BytesIO(content), offset, offset + split_bytes)
        for offset in range(0, len(content), split_bytes)
    ]
    assert [entry for split in splits for entry in split] == list(
        recover_records(BytesIO(content))
    )


@pytest.mark.parametrize("split_bytes", [97, len(RECORDS[0]), 5000])
def test_split_starting_inside_nested_archive_adds_no_records(
    spark, tmp_path, split_bytes
):
    inner = b"".join([*RECORDS, *GZIP_MEMBERS])
    outer = encode_record(
        9, None, inner, len(inner), sha256(inner).hexdigest(), None, DATE
    )
    files = {
        "nested.warc": RECORDS[0] + outer + b"\0" * 700 + RECORDS[1] + outer,
        "cut.warc.gz": b"".join(GZIP_MEMBERS)[5:-5],
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    entries = collect_rows(scan_archives(spark, str(tmp_path), split_bytes))
    actual = [
        (row["file"].rpartition("/")[2], row["offset"], row["length"], row["payload"])
        for row in entries
    ]

    assert sorted(actual) == [
        (name, entry.offset, entry.length, getattr(entry, "payload", None))
        for name in sorted(files)
        for entry in recover_records(BytesIO(files[name]))
    ]


def test_recovers_record_following_truncated_header():
    for prefix_length in range(1, len(RECORDS[0])):
        *_, last = recover_records(BytesIO(RECORDS[0][:prefix_length] + RECORDS[1]))
        assert (last.offset, last.fields["page-id"], last.payload) == (
            prefix_length,
            "1",
            PAYLOADS[1],
        )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (RECORDS[1].replace(b"<p>", b"<b>"), "a digest does not match"),
        (
            RECORDS[1].replace(b"<p>", b""),
            "the record does not end where its length says",
        ),
        (
            RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 99", 1),
            "the record is cut off",
        ),
        (RECORDS[1].replace(b"WARC-Type", b"Other"), "a mandatory field is missing"),
        (GZIP_MEMBERS[1][:-6] + b"\0" * 6, "the gzip member is corrupt"),
        (random.Random(0).randbytes(2**14 - 3), "there is no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failed_check(damaged, problem):
    payloads, gaps = read_payloads_and_gaps(GZIP_MEMBERS[0] + damaged + RECORDS[2])
    assert payloads == [PAYLOADS[0], PAYLOADS[2]] and gaps == [
        Gap(len(GZIP_MEMBERS[0]), len(damaged), problem)
    ]


def test_reads_legacy_records_and_single_member_gzip_files():
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest:\r\n sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
    header += b"warc-record-id: <urn:x:1>\r\nwarc-date: 2009-01-01T00:00:00Z\r\n"
    legacy_record = header + b"content-length: 3\r\n\r\nabc\r\n\r\n"
    assert read_payloads_and_gaps(gzip.compress(legacy_record + b"".join(RECORDS))) == (
        [b"abc", *PAYLOADS],
        [],
    )
    assert read_payloads_and_gaps(legacy_record.replace(b"abc", b"abd"))[
        0
    ] == [] and read_payloads_and_gaps(b"") == ([], [])


def test_pages_round_trip_as_response_and_revisit_records(spark, small_dir, tmp_path):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    ]
    htmls = [
        None,
        "",
        *["é" * 50] * 3,
        *["x" * 99] * 2,
        pages[0][2],
        RECORDS[0].decode("latin-1"),
        generate_text(200_000, 1),
    ]
    urls = [None, "http://example.org/é \r\nWARC-Type: x"]
    pages += [(900 - index, urls[index % 2], html) for index, html in enumerate(htmls)]
    create_small_dataframe(spark, pages, SCHEMA).coalesce(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = collect_by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")

    assert len(actual) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        record = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        assert tuple(actual[page_id].values()) == (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            *record,
        )


def test_recovers_edge_case_rows_and_logs_gap_for_truncated_record(spark, tmp_path):
    html = generate_text(60, 1)
    archive_dir = tmp_path / "an archive"
    rows = [
        (None, None, html),
        (1, "a", html),
        (1, "a", html),
        (2, "b", html),
        (3, "c", generate_text(60, 3)),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).coalesce(1),
        "payload",
        "digest",
        "original",
    )
    manifest = collect_rows(
        write_archives(pages, str(archive_dir), DATE, file_bytes=1000)
    )
    last_file = max(archive_dir.glob("*.warc.gz"))
    last_file.write_bytes(last_file.read_bytes()[:-20])
    records = collect_rows(
        recover_archives(spark, str(archive_dir), str(tmp_path / "log"))
    )

    assert len(manifest) > 1 and sum(row["n_records"] for row in manifest) == len(rows)
    assert sorted(
        (row["page_id"] or 0, row["refers_to"], row["payload"].decode())
        for row in records
    ) == [
        (0, None, html),
        (1, None, html),
        (1, None, html),
        (2, 1, ""),
    ]
    (gap,) = pq.read_table(tmp_path / "log").to_pylist()
    assert (
        gap["file"].endswith(last_file.name)
        and gap["offset"] + gap["length"] == last_file.stat().st_size
    )


def test_empty_table_produces_no_records(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_rows(queries.archived_pages(spark, str(tmp_path))) == []
