"""Tests for suffix sorting and repeated passage removal against brute-force implementations."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundloom.llm import anchors, disk_queue, queries
from fundloom.llm.disk_queue import DiskQueue, SpillConfig
from fundloom.llm.induced_sort import descending_suffixes
from fundloom.llm.repeated_passages import TaskLimits, remove_repeats, strip_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import collect_sorted


def remove_passages_by_brute_force(
    texts: dict, window: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(content[start : start + window])
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            spans,
            np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


@settings(
    max_examples=120,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    unit=st.lists(st.sampled_from(b"\x00abc\xff"), min_size=1, max_size=40),
    copies=st.integers(1, 4),
    depth=st.sampled_from([1, 5, 100]),
    band=st.sampled_from([2, 16, 8192]),
    memory=st.sampled_from([4, 1000]),
)
def test_induced_sort_matches_naive_sort(
    tmp_path, monkeypatch, unit, copies, depth, band, memory
):
    monkeypatch.setattr(disk_queue, "BAND_TUPLES", band)
    text = bytes(unit * copies + unit[:3])
    blocks = descending_suffixes(
        np.frombuffer(text, np.uint8), depth, SpillConfig(str(tmp_path), memory)
    )
    positions, lcp_lengths = (np.concatenate(part).tolist() for part in zip(*blocks))
    assert positions == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + depth] for start in positions]
    assert lcp_lengths == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def test_disk_queue_spills_preserves_insertion_order_and_cleans_up(tmp_path):
    tuples = np.zeros((50_000, 4), np.int32)
    tuples[:, 0], tuples[:, 1] = np.random.default_rng(0).zipf(
        1.5, len(tuples)
    ) % 300, np.arange(len(tuples))
    with DiskQueue(
        np.bincount(tuples[:, 0]), SpillConfig(str(tmp_path), 3000)
    ) as queue:
        for chunk in np.array_split(tuples, 40):
            queue.push(chunk)
        assert (
            sum(file.stat().st_size for file in tmp_path.iterdir())
            >= tuples[3000:].nbytes
        )
        popped = []
        while len(batch := queue.pop()[0]):
            popped.append(batch)
    assert np.array_equal(
        np.concatenate(popped), tuples[np.argsort(tuples[:, 0], kind="stable")]
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(100, 32), (100, 83), (20, 20), (3, 3)]
)
def test_pieces_cover_each_window_once_and_identical_windows_share_anchor(
    monkeypatch, window, anchor_bytes
):
    monkeypatch.setattr(anchors, "CHUNK_WINDOWS", 700)
    texts = [
        (text or "").encode()
        for text in (generate_text(1, 200), *EDGE_CASE_TEXTS, generate_text(1, 150))
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    pieces = anchors.cut(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window, anchor_bytes
    )
    anchor_by_window, covered = {}, []
    for row, start, count, anchor, is_periodic in zip(*pieces):
        windows = [
            texts[row][offset : offset + window]
            for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert count <= anchors.PIECE_WINDOWS and (
            is_periodic or len(set(windows)) == count
        )
        covered += [(row, offset) for offset in range(start, start + count)]
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_remove_repeats_matches_brute_force_with_skewed_anchors_small_slices_and_spilling(
    spark,
):
    rng = random.Random(0)
    passage = generate_text(1, 70, "de")
    line = generate_text(2, 40)[:90]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage[:99],
        passage[:99],
        "q" * 100,
        "q" * 101,
        generate_text(3, 4000),
    ]
    for seed in range(10, 50):
        shared_text = rng.choice(
            [passage, passage[rng.randrange(50) :], line, line, generate_text(3, 60)]
        )
        texts.append(
            generate_text(seed, rng.randrange(30))
            + shared_text
            + generate_text(-seed - 100, rng.randrange(30))
        )
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    limits = TaskLimits(pieces_per_anchor=6, slice_bytes=4000, queue_tuples=500)
    actual = remove_repeats(make_dirty_documents(spark, texts), limits=limits).collect()
    assert len(actual) == len(texts)
    assert {
        row.doc_id: ([*map(list, row.spans)], row.kept) for row in actual
    } == remove_passages_by_brute_force(texts, 100)


def test_strip_repeats_preserves_schema_and_drops_partial_characters(spark):
    # The repeat in the second text ends with the first byte of its "ö".
    docs = make_dirty_documents(
        spark,
        {1: "abcdeä", 2: "xabcdeöy", 3: "abcde", 4: None, 5: "", 6: "abc", 7: "def"},
    )
    stripped_df = strip_repeats(docs, min_bytes=5)
    assert stripped_df.dtypes == docs.dtypes
    expected = [(1, "abcdeä"), (2, "xy"), (4, None), (5, ""), (6, "abc"), (7, "def")]
    assert collect_sorted(stripped_df, "doc_id", "text", "spans") == [
        (*row, "other") for row in expected
    ]


def test_strip_repeats_does_not_merge_partial_characters(spark):
    # The repeat starts with the last byte of "Ĥ" and ends with the first of "ö"; the remaining bytes encode "Ķ".
    docs = documents(spark, {1: "äabcdeü", 2: "xĤabcdeöy"})
    assert collect_sorted(strip_repeats(docs, min_bytes=5)) == [
        (1, "äabcdeü"),
        (2, "xy"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, {})).collect() == []


def test_dedup_query_matches_brute_force_on_sample(spark, tiny_dir):
    texts = dict(
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted(queries.suffix_array_dedup(spark, tiny_dir)) == [
        (
            doc_id,
            (size := len(texts[doc_id].encode())),
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in remove_passages_by_brute_force(
            texts, 100
        ).items()
    ]
