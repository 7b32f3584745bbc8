"""Write web pages to WARC archives, and read archives of any size in parallel without an index."""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays, task_files
from fundloom.llm.corpus import deduplicate_by_id
from fundloom.llm.runtime import frugal, map_batches, workspace
from fundloom.llm.warc_format import BUFFER_BYTES, ArchiveReader, encode_gzip_member
from fundloom.operators.frames import repartition_for_fanout
from fundloom.operators.joins import lookup
from fundloom.sources import folders

# The WARC profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    response record and the others become revisit records that refer to it. Records are dated `captured_at`
    (default: now) and store the page id in the `Page-ID` header. Payloads are never truncated. A null `html`
    becomes an empty payload, and a null `url` becomes `urn:page:<id>`.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum `html`.
    Other columns are ignored. Empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    folder = task_files.create_output_folder(spark, folder)
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "CAST(page_id AS long)",
        "CAST(url AS string)",
        "coalesce(CAST(html AS binary), X'') AS payload",
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    with workspace(spark, "archives") as materialize:
        digests = materialize(
            pages.filter(f"length(payload) >= {min_revisit_bytes}").select(
                "page_id", "digest"
            )
        )
        originals = digests.groupBy("digest").agg(
            *named_columns(original="min(page_id)", copies="count(*)")
        )
        duplicates = lookup(digests, originals.filter("copies > 1"), ["digest"])
        revisits = duplicates.filter("page_id != original").select(
            "page_id", "original"
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records = pages.join(materialize(revisits), "page_id", "left")
        record_counts = map_batches(
            records, _write_archive, "records long", folder=folder, date=date
        )
        with frugal(spark):
            (total,) = record_counts.selectExpr("coalesce(sum(records), 0)").first()
    folders.mark_complete(spark, folder)
    return total


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Recursively read the `*.warc.gz` files at `path`, in byte-range splits that tasks scan independently.

    `split_bytes` defaults to `spark.sql.files.maxPartitionBytes`. Returns `file`, `offset`, `record_type`,
    `record_id`, `target_uri`, `refers_to`, all `headers` keyed by lowercase name, and the raw `payload`,
    which is empty for revisit records. A corrupt archive fails the read.
    """
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    splits = files.filter("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    schema = "file string, offset long, headers map<string, string>, payload binary"
    return map_batches(
        repartition_for_fanout(splits), _read_splits, schema, split_bytes=split_bytes
    ).selectExpr(
        "file",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS target_uri",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "payload",
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[tuple]:
    pages = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in arrays.text_chunk_slices(batch["payload"], BUFFER_BYTES)
    )
    if first_page := next(pages, None):
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with task_files.publish(folders.join(folder, file_name)) as stream:
            stream.write(_build_warcinfo_record(file_name, date))
            for count, page in enumerate(chain([first_page], pages), 1):
                stream.write(_build_page_record(date, **page))
        yield ([count],)


def _make_record_id(date: str, key: int | str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{key}').urn}>"


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return encode_gzip_member(
        headers, b"software: fundloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, f"{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": str(page_id),
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None:
        return encode_gzip_member(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(date, f"{original}/{digest}"),
    }
    return encode_gzip_member(headers | revisit_headers, http_headers.encode())


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[Iterator]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        with task_files.open_file(path) as file:
            for record in ArchiveReader(file, path).records(start, start + split_bytes):
                rows.append(
                    (path, record.offset, list(record.headers.items()), record.payload)
                )
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= BUFFER_BYTES:
                    yield zip(*rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield zip(*rows)
