"""Convert raw documents into packed training sequences using five stages from `fundloom.llm`.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the input columns, regardless of name; nulls in columns other than `doc_id`, `text` and
`lang` pass through unchanged. Texts of any length are processed in full, and empty input yields empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fundloom.llm.language_id import fit_language_model
from fundloom.llm.near_duplicates import drop_near_duplicates
from fundloom.llm.quality_rules import filter_by_rules
from fundloom.llm.queries import packed_pieces, read_table
from fundloom.llm.repeated_passages import strip_repeats
from fundloom.llm.runtime import load_or_compute, stored, workspace
from fundloom.session import build_session
from fundloom.sources import folders


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on rows labeled with `lang`, and drop texts that score low for every language.

    Null texts and texts with no letters are dropped. Duplicate rows get the same result, and IDs are ignored.
    """
    return fit_language_model(docs).accepted(docs, min_score=0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality rules.

    Null and empty texts are dropped. Duplicate rows get the same result, and IDs are ignored.
    """
    return filter_by_rules(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of near-duplicates (at least 80% similarity on five-word shingles).

    Texts with no words are all kept. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte passage that duplicates an earlier one, and recompute `n_chars` if present.

    A document is dropped if all its text is removed, but null and empty input texts are kept. Rows with
    a null ID are dropped, and the rest are deduplicated by ID.
    """
    deduplicated = strip_repeats(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its position and IDs.

    A null or empty text yields only the end token. Rows with a null ID are dropped, and duplicate IDs count once.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "pipeline") as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), final_name)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage's output under `out_dir` and return all outputs by stage name.

    An interrupted run resumes after its last completed stage, so a different input needs a different `out_dir`.
    """
    docs = read_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage in STAGES:
        docs = tables[name] = load_or_compute(
            spark, folders.join(out_dir, name), partial(stage, spark, docs, sf_dir)
        )
    return tables


def main() -> None:
    """Run or resume the pipeline, and print how many rows each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="where the stages' tables are kept")
    args = parser.parse_args()
    for name, table in run_with_checkpoints(
        build_session("corpus-pipeline"), args.data_dir, args.out_dir
    ).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
