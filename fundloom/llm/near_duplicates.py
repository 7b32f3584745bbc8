"""Near-duplicate document clustering using word shingles and SetSketch locality-sensitive hashing (LSH).

1. Each text is sketched, and its registers are banded into LSH buckets. Documents with identical shingle
   sets are collapsed into one representative, and buckets with the same minimum doc_id are merged.
2. Skewed buckets are split by how their members differ from a common template; see `crowds`.
3. Each bucket is partitioned into blocks of bounded size. Some blocks are pivots, and each pivot is paired
   with every block to form a *tile*. Within a tile, a likelihood test on the registers prefilters candidate
   pairs, the full sets verify them, and only edges between documents not yet connected are emitted.
4. Edges are merged into connected components. A bucket is complete once all members outside its largest
   component have been pivots; until then steps 2 and 3 are repeated with more pivots.

A typical bucket fits in a single tile, and step 2 splits large buckets of template variants, so the cost
scales with the number of members in a bucket rather than the number of pairs. No candidate is skipped.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays
from fundloom.llm.corpus import get_texts_by_id, deduplicate_by_id
from fundloom.llm.crowds import IS_OPEN, split_skewed_buckets
from fundloom.llm.hashing import shingle_set
from fundloom.llm.runtime import Store, frugal, map_batches, stored, workspace
from fundloom.llm.setsketch import REGISTERS, Banding, JointEstimate, sketch
from fundloom.operators.frames import (
    with_columns,
    create_empty_df,
    repartition_for_fanout,
)
from fundloom.operators.graphs import connected_components
from fundloom.operators.joins import lookup

# A document's weight is its shingle count plus this fixed overhead, which also bounds the documents per block.
DOCUMENT_WEIGHT = 1024
BLOCK_WEIGHT = 256 * DOCUMENT_WEIGHT
PIVOT_GROWTH = 4
SKETCHING_BYTES = 256 << 10


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss: float = 1e-6,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and `kept`,
    which flags the document with that id. Every edge is verified on the full sets of 64-bit shingle hashes.
    The false negative rate is about `miss` for pairs at the threshold, and far lower for more similar pairs.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words`
    words is a single shingle; a null text or one without words has no shingles and never matches.
    Texts are never truncated. Rows with a null id are dropped, and rows that share an id are treated as
    one document with the maximum text value. Other columns are ignored, and empty input returns an
    empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    texts = get_texts_by_id(docs).selectExpr("doc_id", "CAST(text AS binary) AS text")
    banding = Banding.for_threshold(threshold, miss)
    with workspace(docs.sparkSession, "near-duplicates") as store:
        schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
        signatures = store(
            map_batches(texts, _summaries, schema, width=shingle_words, banding=banding)
        )
        classes = signatures.groupBy("set_key").agg(
            *named_columns(
                doc_id="min(doc_id)",
                n_shingles="first(n_shingles)",
                buckets="first(buckets)",
            )
        )
        members = store(_bucket_members(classes))
        candidates = texts.join(
            store(members.select("doc_id").distinct()), "doc_id", "left_semi"
        )
        schema = "doc_id long, shingles array<long>, registers binary"
        shingle_sets = store(
            map_batches(candidates, _full_sets, schema, width=shingle_words)
        )
        components = _find_connected_components(
            members, shingle_sets, Fraction(str(threshold)), miss, block_weight, store
        )

        set_components = _with_component(
            classes.select("set_key", "doc_id"), components
        ).select("set_key", "component")
        groups = lookup(signatures, set_components, ["set_key"]).selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id = component AS kept",
        )
        return stored(groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Remove near duplicates, keeping the row that `near_duplicate_groups` flags as `kept` in each group.

    Among identical or similar texts of any length, the minimum id is kept. Null texts and texts without words
    are all kept. Rows with a null id are dropped, and duplicate ids resolve to the row with the maximum text
    value. All other columns are preserved regardless of their names, and empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs)
    duplicates = (
        near_duplicate_groups(docs, threshold, shingle_words)
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicates = stored(duplicates, "surplus")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for chunk in arrays.text_chunk_slices(
            batch["text"], SKETCHING_BYTES, bytes_per_row=8 * REGISTERS
        ):
            yield batch["doc_id"][chunk], [
                shingle_set(text, width) for text in batch["text"][chunk].to_pylist()
            ]


def _summaries(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[tuple]:
    """Yield batches of document ids, shingle counts, set hashes and LSH bucket keys.

    An empty set gets no buckets and is keyed by its doc_id, so it never matches another set.
    """
    for doc_ids, shingle_sets in _shingle_batches(batches, width):
        sizes = np.array(list(map(len, shingle_sets)))
        set_keys = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_id.tobytes()
            for doc_id, shingles in zip(doc_ids.to_numpy(), shingle_sets)
        ]
        buckets = banding.keys(sketch(shingle_sets))[sizes > 0].ravel()
        yield doc_ids, sizes, set_keys, arrays.list_column(
            buckets, arrays.lengths_to_offsets((sizes > 0) * banding.bands)
        )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for doc_ids, shingle_sets in _shingle_batches(batches, width):
        shingles = arrays.list_column(
            np.concatenate(shingle_sets).view(np.int64),
            arrays.lengths_to_offsets(list(map(len, shingle_sets))),
        )
        yield doc_ids, shingles, [
            registers.tobytes() for registers in sketch(shingle_sets)
        ]


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, keying each bucket by its minimum doc_id.

    Near duplicates collide in most bands. Merging those buckets preserves every candidate pair, and shuffles
    each set to a few tiles instead of one per band.
    """
    members = classes.selectExpr(
        "explode(buckets) AS band",
        "doc_id",
        f"n_shingles + {DOCUMENT_WEIGHT} AS weight",
    )
    bands = members.groupBy("band").agg(
        *named_columns(bucket="min(doc_id)", has_several="sum(weight) > max(weight)")
    )
    return (
        lookup(members, bands.filter("has_several"), ["band"])
        .select("bucket", "doc_id", "weight")
        .distinct()
    )


def _find_connected_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    miss: float,
    block_weight: int,
    store: Store,
) -> DataFrame:
    """Return `node` and `component` for every document connected to one with a smaller id."""
    spark = members.sparkSession
    components = create_empty_df(spark, "node long, component long")
    max_pivots = 1
    while True:
        members, edges = split_skewed_buckets(
            _with_component(members, components),
            shingle_sets,
            threshold,
            block_weight,
            store,
        )
        blocks = store(_assign_candidate_blocks(members, block_weight, max_pivots))
        tiles = repartition_for_fanout(
            _tile_places(blocks).join(shingle_sets, "doc_id"), "tile"
        )
        # Row order determines a tile's spanning edges, so sort to keep task retries deterministic.
        tiles = tiles.sortWithinPartitions("tile", "block", "doc_id")
        verified_edges = map_batches(
            tiles, _tile_links, "a long, b long", threshold=threshold, miss=miss
        )
        edges = store(edges.union(verified_edges).distinct())
        if not edges.isEmpty():
            with frugal(spark):
                components = connected_components(edges.union(components))
        members = blocks.filter("outer_blocks > pivots AND block >= pivots").select(
            "bucket", "doc_id", "weight"
        )
        buckets = (
            _with_component(members, components)
            .groupBy("bucket")
            .agg(*named_columns(is_open=IS_OPEN))
        )
        if members.isEmpty() or not buckets.filter("is_open").count():
            return components
        shingle_sets = store(
            shingle_sets.join(
                store(members.select("doc_id").distinct()), "doc_id", "left_semi"
            )
        )
        max_pivots *= PIVOT_GROWTH


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_columns(joined, component="coalesce(component, doc_id)")


def _assign_candidate_blocks(
    members: DataFrame, block_weight: int, max_pivots: int
) -> DataFrame:
    """Hash-partition the members of buckets that span multiple components into numbered blocks.

    The `outer_blocks` come first and hold the members outside the bucket's largest component. Only they
    can be pivots, since the other members are already connected. A bucket within `block_weight` is one block.
    """
    buckets = (
        members.groupBy("bucket", "component")
        .agg(*named_columns(weight="sum(weight)"))
        .groupBy("bucket")
        .agg(*named_columns(total="sum(weight)", main="max(struct(weight, component))"))
        .filter("total > main.weight")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil((total - main.weight) / {block_weight}) AS outer_blocks",
            f"if(total > {block_weight}, ceil(main.weight / {block_weight}), 0) AS main_blocks",
        )
    )
    hash_expr = f"xxhash64(doc_id, bucket, {max_pivots})"
    return lookup(members, buckets, ["bucket"]).selectExpr(
        *members.columns,
        f"""if(component = main AND main_blocks > 0,
               outer_blocks + pmod({hash_expr}, main_blocks), pmod({hash_expr}, outer_blocks)) AS block""",
        "outer_blocks",
        "outer_blocks + main_blocks AS blocks",
        f"least(outer_blocks, {max_pivots}) AS pivots",
    )


def _tile_places(blocks: DataFrame) -> DataFrame:
    """Replicate members to tiles, pairing pivot blocks with every block and other blocks with every pivot."""
    block_pairs = blocks.selectExpr(
        "*", "explode(sequence(0, if(block < pivots, blocks, pivots) - 1)) AS partner"
    )
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "block",
        "block <= partner AS asks",
        "block >= partner AS answers",
        "doc_id",
        "component",
    )


def _tile_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, miss: float
) -> Iterator[tuple]:
    edges = []
    for tile_batches in arrays.groups(batches, "tile"):
        edges += _find_spanning_edges(
            pa.concat_batches(list(tile_batches)), threshold, miss
        )
        if len(edges) >= 10_000:
            yield zip(*edges)
            edges = []
    if edges:
        yield zip(*edges)


def _find_spanning_edges(
    tile: pa.RecordBatch, threshold: Fraction, miss: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between components that connects all similar documents in a tile."""
    labels, is_query, is_target = arrays.numbers(tile, "component", "asks", "answers")
    registers = (
        arrays.flatten_bytes(tile["registers"])[0]
        .view(np.uint16)
        .reshape(-1, REGISTERS)
    )
    shingles, offsets = arrays.flatten_values(tile["shingles"])
    sizes = np.diff(offsets)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    in_query = np.zeros(len(codes), bool)
    for row in np.flatnonzero(is_query):
        candidates = row + np.flatnonzero(
            is_target[row:] & (labels[row:] != labels[row])
        )
        if len(candidates):
            estimate = JointEstimate(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimate.may_reach(float(threshold), miss)]
        if not len(candidates):
            continue
        query_codes = codes[offsets[row] : offsets[row + 1]]
        in_query[query_codes] = True
        hits = in_query[
            codes[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_query[query_codes] = False
        intersection = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection.astype(object) * threshold.denominator
            >= union.astype(object) * threshold.numerator
        ]
        min_label, *merged_labels = np.unique(labels[np.append(matches, row)]).tolist()
        labels = np.where(np.isin(labels, merged_labels), min_label, labels)
        yield from ((min_label, label) for label in merged_labels)
