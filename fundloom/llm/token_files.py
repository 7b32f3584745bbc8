"""Store a tokenized corpus in compressed shards that support random access by document.

A corpus directory contains shards in the `seekable` format, each covering a range of doc ids, and a
manifest that lists them. The manifest is written last, so a directory without one is incomplete.
Each shuffle partition produces at most one shard.
"""

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundloom.llm import arrays, task_files
from fundloom.llm.corpus import get_texts_by_id
from fundloom.llm.runtime import frugal, map_batches
from fundloom.llm.seekable import TokenFile, write_token_file
from fundloom.llm.tokenizing import Definition, encode_documents
from fundloom.sources import folders

MANIFEST = "manifest.json"
READ_BATCH_TOKENS = 1 << 20

_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class Shard(NamedTuple):
    """Manifest entry for a single token file."""

    first_doc_id: int
    name: str
    n_documents: int
    n_tokens: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = 64 << 10,
) -> list[Shard]:
    """Tokenize each full text, append `end_id`, and write the token ids to a new directory in `doc_id` order.

    Documents are packed into frames of about `frame_bytes`; larger documents are never split. Null text is
    treated as empty and encodes to just `end_id`. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the maximum text. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    folder = task_files.create_output_folder(spark, folder)
    shard_metadata = map_batches(
        get_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id"),
        _write_shard,
        "first_doc_id long, name string, n_documents long, n_tokens long",
        folder=folder,
        definition=Definition.read(spark, tokenizer_path),
        end_id=end_id,
        frame_bytes=frame_bytes,
    )
    with frugal(spark):
        shards = sorted(Shard(*row) for row in shard_metadata.collect())
    manifest = {"end_id": end_id, "shards": [shard._asdict() for shard in shards]}
    folders.write_text(
        spark, folders.join(folder, MANIFEST), json.dumps(manifest, indent=1)
    )
    return shards


def read_token_files(
    spark: SparkSession, folder: str, selected_docs: DataFrame | None = None
) -> DataFrame:
    """Read the whole corpus, or only the frames needed for the `doc_id` values in `selected_docs`.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `ids` (packed as
    little-endian uint32). Null and unknown doc ids are skipped, and duplicates are read once. A corrupt
    frame fails any read that accesses it.
    """
    folder = folders.qualify_path(spark, folder)
    manifest_entries = json.loads(
        folders.read_text(spark, folders.join(folder, MANIFEST))
    )["shards"]
    shards = [Shard(**shard) for shard in manifest_entries]
    paths = [folders.join(folder, shard.name) for shard in shards]
    shard_offsets = arrays.lengths_to_offsets([shard.n_tokens for shard in shards])
    if selected_docs is None:
        shard_indices = spark.range(len(shards), numPartitions=max(1, len(shards)))
        return map_batches(
            shard_indices,
            _read_shards,
            _DOCUMENT_SCHEMA,
            paths=paths,
            starts=shard_offsets,
        )
    doc_ids = selected_docs.select(col("doc_id").cast("long")).dropna().distinct()
    sorted_ids = doc_ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    first_doc_ids = np.array([shard.first_doc_id for shard in shards], np.int64)
    return map_batches(
        sorted_ids,
        _read_wanted,
        _DOCUMENT_SCHEMA,
        paths=paths,
        starts=shard_offsets,
        firsts=first_doc_ids,
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Definition,
    end_id: int,
    frame_bytes: int,
) -> Iterator[tuple]:
    encoded_batches = encode_documents(batches, definition, end_id)
    if first_batch := next(encoded_batches, None):
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
        with task_files.publish(folders.join(folder, file_name)) as stream:
            index = write_token_file(
                stream, chain([first_batch], encoded_batches), frame_bytes
            )
        yield [index[0, 0]], [file_name], [len(index)], [index[:, 1].sum()]


def _read_shards(
    batches: Iterator[pa.RecordBatch], paths: list[str], starts: np.ndarray
) -> Iterator[tuple]:
    for batch in batches:
        for shard_index in batch["id"].to_pylist():
            yield from _read(paths[shard_index], starts[shard_index], None)


def _read_wanted(
    batches: Iterator[pa.RecordBatch],
    paths: list[str],
    starts: np.ndarray,
    firsts: np.ndarray,
) -> Iterator[tuple]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        shard_indices = np.searchsorted(firsts, doc_ids, "right") - 1
        for shard_index in np.unique(shard_indices[shard_indices >= 0]):
            yield from _read(
                paths[shard_index],
                starts[shard_index],
                doc_ids[shard_indices == shard_index],
            )


def _read(path: str, shard_offset: int, doc_ids: np.ndarray | None) -> Iterator[tuple]:
    with task_files.open_file(path) as file:
        reader = TokenFile(file)
        rows = (
            np.arange(len(reader.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
        )
        lengths = np.diff(reader.offsets)[rows]
        for chunk in arrays.chunk_slices(lengths, READ_BATCH_TOKENS):
            ids = np.concatenate(list(reader.documents(rows[chunk])), dtype="<u4")
            ids_column = arrays.binary_column(
                ids, arrays.lengths_to_offsets(lengths[chunk])
            )
            yield reader.doc_ids[rows[chunk]], shard_offset + reader.offsets[
                rows[chunk]
            ], lengths[chunk], ids_column
