"""Tests for the five-stage pipeline end to end, and for operator cleanup."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundloom.llm import task_files
from fundloom.llm.__main__ import corpus_queries, main
from fundloom.llm.queries import BYTE_TOKENIZER
from fundloom.llm.runtime import LOW_RESOURCE_CONF, workspace
from fundloom.llm.tokenizing import get_tokenizer_path
from fundloom.sources import folders
from tests.llm.samples import (
    SYLLABLES,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    make_df,
    losing_shuffle_outputs,
    collect_sorted,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans string"


def write_documents(folder, rows: list[tuple]) -> str:
    table = make_arrow_table(
        DOCUMENTS_SCHEMA, [(*row, None, None, "other", "other") for row in rows]
    )
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def run_on(spark, folder, rows: list[tuple]) -> dict[int, str]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    token_ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.run(spark, write_documents(folder, rows)).collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_applies_every_stage_and_preserves_clean_documents_despite_lost_shuffle_outputs(
    spark, tmp_path
):
    languages = [*SYLLABLES] * 12
    clean_rows = [
        (seed, generate_text(seed, 150, language), language)
        for seed, language in enumerate(languages)
    ]
    first_text = clean_rows[0][1]
    unique_text = generate_text(200, 200)
    dirty_rows = [
        (100, None, None),
        (101, " ".join(map(str, range(99))), "en"),
        (102, generate_text(201, 30), None),
        (103, "### ".join(generate_text(202, 100).split()), "en"),
        (104, first_text + " Extra words.", "en"),
        (105, unique_text + first_text[:400], "en"),
        (None, generate_text(203, 100), "en"),
        clean_rows[1],
    ]
    with losing_shuffle_outputs(spark):
        assert run_on(spark, tmp_path, clean_rows + dirty_rows) == {
            doc_id: text for doc_id, text, _ in clean_rows
        } | {105: unique_text}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [2, 3, 4, 4, 5]),
        ("quality_rules", [2, 3, 4, 4, 5]),
        ("minhash_near_dedup", [0, 1, 2, 3, 5]),
        ("suffix_array_dedup", [0, 1, 2, 3, 5]),
        ("sequence_packing", None),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, kept):
    unique_text = generate_text(3, 150)
    texts = dict(
        enumerate(
            [
                None,
                "",
                generate_text(1, 25_000),
                generate_text(2, 150),
                generate_text(2, 150),
                unique_text + generate_text(2, 150)[:200],
            ]
        )
    )
    rows = [
        (doc_id, texts[doc_id], None if doc_id == 3 else "en", None)
        for doc_id in (*texts, 4)
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string, lang string, n_chars long", rows)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "sequence_packing":
        token_counts = [
            (doc_id, len(ids))
            for doc_id, ids in reference_token_ids(
                BYTE_TOKENIZER, texts, end_id=1
            ).items()
        ]
        assert collect_sorted(result.groupBy("doc_id").sum("length")) == token_counts
        return
    assert result.dtypes == docs.dtypes and collect_sorted(
        result, "doc_id", "kept"
    ) == [(doc_id, "other") for doc_id in kept]
    if name == "suffix_array_dedup":
        lengths = [None, *map(len, ("", texts[2], texts[3], unique_text))]
        assert collect_sorted(result, "doc_id", "n_chars") == list(zip(kept, lengths))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_on(spark, tmp_path, []) == {}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(condition: str):
        def apply(spark, docs, sf_dir):
            started_stages.append(condition)
            return docs.filter(condition)

        return apply

    data_dir = write_documents(
        tmp_path, [(doc_id, "text", "en") for doc_id in range(4)]
    )
    out_dir = f"{tmp_path}/out"
    failing_condition = "assert_true(doc_id < 3, 'Stopped on purpose') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_stage("doc_id > 0")),
            ("second", make_stage(failing_condition)),
        ],
    )
    with pytest.raises(Exception, match="Stopped on purpose"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, out_dir)
    corpus_pipeline.STAGES[1] = ("second", make_stage("doc_id < 3"))
    for _ in range(2):
        assert collect_sorted(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, out_dir)["second"],
            "doc_id",
        ) == [(1,), (2,)]
    assert started_stages == ["doc_id > 0", failing_condition, "doc_id < 3"]


def test_cli_exposes_every_operator_and_writes_result(spark, tmp_path):
    data_dir = write_documents(
        tmp_path, [(1, generate_text(1, 120), "en"), (2, None, None)]
    )
    main(["quality_rules", data_dir, f"{tmp_path}/result"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "kept"
    ) == [(1, True), (2, False)]
    assert len(corpus_queries()) == 13


def test_workspace_deletes_tables_and_restores_conf_on_exit(spark):
    original_conf = [spark.conf.get(name) for name in LOW_RESOURCE_CONF]
    with workspace(spark, "test") as store:
        (file,) = store(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.exists(spark, file)
    assert (
        not folders.exists(spark, file)
        and [spark.conf.get(name) for name in LOW_RESOURCE_CONF] == original_conf
    )


def test_publish_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(Stopped), task_files.publish(str(tmp_path / "file")) as stream:
        stream.write(b"half")
        raise Stopped
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with task_files.publish(f"file:{tmp_path}/file") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]
