"""Tests for writing WARC archives and reading them from arbitrary byte ranges."""

import gzip
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundloom.llm import queries
from fundloom.llm.warc import read_warc, write_warc
from fundloom.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    encode_gzip_member,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.llm.sql import assert_matches_corpus_sql
from tests.support import make_arrow_table, make_df, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(block: bytes, level: int = 4) -> bytes:
    return encode_gzip_member({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(content: bytes, split_bytes: int) -> list[bytes]:
    reader = ArchiveReader(pa.BufferReader(content), "archive")
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in reader.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 37, 1000, 10**6])
def test_each_record_is_read_once_even_with_nested_archives(size):
    nested_archive = resource(b"inner one") + resource(b"inner two")
    blocks = [
        b"",
        nested_archive,
        GZIP_MAGIC * 9,
        gzip.compress(b"not a record"),
        b"\r\n\r\nWARC/1.1\r\n",
        nested_archive,
    ]
    assert (
        read_blocks_by_range(
            b"".join(resource(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [5000, 100_000])
def test_reads_records_spanning_splits_and_raises_on_corruption(size):
    blocks = [
        random.Random(length).randbytes(length)
        for length in (3000, 1_200_000, *range(2000, 2050))
    ]
    content = b"".join(map(resource, blocks))
    assert read_blocks_by_range(content, size) == blocks
    # Deliberately corrupt the archive with leading garbage, truncation or a missing byte.
    for corrupt_content in (
        b"junk" + content,
        content[:-5],
        content[:-30_000] + content[-29_999:],
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupt_content, size)


def test_pages_round_trip_with_small_splits(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "\r\n\r\nWARC/1.1\r\n\r\n"]
    pages = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        (-1, None, "no url"),
        (-2, "https://example.org/ä b\r\nWARC-Type: x", "odd url"),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [*pages, pages[-3], (-1, None, None), (None, "u", "no id")]
    ).repartition(2)
    output_dir = str(tmp_path / "my archives")
    assert write_warc(with_clashing_columns(pages_df), output_dir) == len(pages)

    records_df = read_warc(spark, output_dir, split_bytes=700).filter(
        "record_type != 'warcinfo'"
    )
    actual = collect_sorted(
        records_df, "int(headers['page-id'])", "target_uri", "payload"
    )
    assert [row[::2] for row in actual] == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )
    assert [uri for _, uri, _ in actual[:2]] == [
        "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x",
        "urn:page:-1",
    ]


@pytest.mark.parametrize(
    "htmls", [["a" * 99, "é" * 50, None, "", generate_text(0, 300)] * 3, []]
)
def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path, htmls
):
    pages = [(20 - i, None, html) for i, html in enumerate(htmls)]
    pq.write_table(make_arrow_table(PAGES_SCHEMA, pages), tmp_path / "pages.parquet")
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_corpus_sql(result_df, queries.WARC_ROUND_TRIP_SQL, str(tmp_path))
    assert result_df.filter("record_type = 'revisit'").count() == (4 if htmls else 0)

    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert collect_sorted(result_df) == expected
