"""Tests for discovering, reading and writing datasets. All data, including malformed text, is synthetic."""

import csv
import io
import random
from decimal import Decimal
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from fundloom.quality.cleaning import clean_folder
from fundloom.quality.profile import profile_folder
from fundloom.quality.screening import read_accepted, validate_and_stage_csv
from fundloom.sources import datasets, files
from fundloom.sources.csv_files import MalformedCsv, read_csv, write_csv
from fundloom.sources.csv_records import validate_folder, validate_path
from fundloom.sources.jdbc import write_jdbc
from tests.support import make_df, listed, collect_sorted, settings


def test_discovery_finds_files_and_folders_and_strips_sort_prefixes(spark, tmp_path):
    for name in (
        "02_prices.csv",
        "2024_sales.csv",
        "notes.txt",
        "_hidden.csv",
        "cleaned_01_funds.csv",
    ):
        (tmp_path / name).touch()
    (tmp_path / "funds.parquet").mkdir()
    assert list(files.discover_datasets(spark, tmp_path)) == [
        "prices",
        "2024_sales",
        "cleaned_01_funds",
        "funds",
    ]
    assert files.discover_datasets(spark, tmp_path, "cleaned_") == {
        "funds": f"{tmp_path}/cleaned_01_funds.csv"
    }


def test_discovery_raises_on_missing_folder_or_duplicate_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.discover_datasets(spark, tmp_path / "typo")
    (tmp_path / "funds.csv").touch()
    (tmp_path / "01_funds.csv").touch()
    with pytest.raises(ValueError, match="more than once"):
        files.discover_datasets(spark, tmp_path)


def test_csv_round_trips_special_characters(spark, tmp_path):
    values = [
        "a\r\nb",
        "a\nb",
        '"quoted"',
        " padded\t",
        "slash\\",
        '\\"',
        "#hash",
        "a,b",
        "é😀",
        '""',
        " ",
        None,
    ]
    df = make_df(
        spark, "first string, last string", [(value, value) for value in values]
    )
    write_csv(df, tmp_path / "texts.csv")
    assert collect_sorted(read_csv(spark, tmp_path / "texts.csv")) == collect_sorted(df)


def test_csv_has_iso_dates_and_empty_fields_for_null(spark, tmp_path):
    write_csv(
        make_df(
            spark, "a string, b date, c int", [(None, "2024-02-01", None)]
        ).coalesce(1),
        tmp_path / "out",
    )
    assert [part.read_text() for part in (tmp_path / "out").glob("*.csv")] == [
        "a,b,c\n,2024-02-01,\n"
    ]


def test_reads_csv_with_bom_and_blank_column_name(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(",a\r\n0,x\r\n".encode("utf-8-sig"))
    assert listed(read_csv(spark, tmp_path / "export.csv"), "a") == [("x",)]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path).collect()


def test_rejects_csv_without_header(spark, tmp_path):
    (tmp_path / "nothing.csv").touch()
    with pytest.raises(ValueError, match="no header"):
        read_csv(spark, tmp_path / "nothing.csv")


@pytest.fixture
def small_splits(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.mark.parametrize("text", ['a "b", c', "two\nlines", '"\n"', "two\rlines"])
def test_large_csv_with_multiline_values_is_split_across_partitions(
    spark, tmp_path, small_splits, text
):
    expected_df = make_df(
        spark,
        "n string, text string",
        [(str(n), text if n == 900 else "plain") for n in range(1000)],
    )
    write_csv(expected_df.coalesce(1), tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = read_csv(spark, tmp_path)
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert len(set(listed(actual_df, "spark_partition_id()"))) > 1


@pytest.mark.parametrize("split_bytes", ["700", "1g"])
def test_records_match_sequential_parser_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    cells = [
        "x",
        "  ",
        "a",
        '5"wide',
        '"1,2"',
        '"\n"',
        '"\n,""\n\n"',
        '""""',
        '"a\r\n,b"',
    ]
    records = [",".join(rng.choices(cells, k=rng.randint(0, 2))) for _ in range(600)]
    records[300:300] = ["a,b", 'x,"' + 'long ""line"",\n' * 200 + '"']
    parts = ["\r\n".join(["", "a,b", *records]), "a,b\n  \n\n1\n"]
    for i, part in enumerate(parts):
        (tmp_path / f"{i}.csv").write_text(part, newline="")
    expected_rows = [
        row
        for part in parts
        for row in [*filter(None, csv.reader(io.StringIO(part, newline="")))][1:]
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = collect_sorted(read_csv(spark, tmp_path, numbered=True))
    assert actual == [
        (line_no, *row, None)[:3] for line_no, row in enumerate(expected_rows, 1)
    ]


def test_reads_csv_with_cr_line_endings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a,b\r1,2\r3,4\r")
    assert collect_sorted(read_csv(spark, tmp_path / "old.csv")) == [
        ("1", "2"),
        ("3", "4"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        profile_folder,
        lambda spark, raw_dir, out_dir: clean_folder(spark, raw_dir, out_dir, out_dir),
    ],
)
@pytest.mark.parametrize(
    ("price", "reason"), [('"12.5', "unclosed_quote"), ("1,204.50", "surplus_fields")]
)
def test_jobs_reject_malformed_csv_without_writing_output(
    spark, tmp_path, job, price, reason
):
    lines = [
        "amfi_code,date,nav",
        *(f"7,2024-01-03,{price if i == 10 else 1}" for i in range(99)),
    ]
    (tmp_path / "nav_history.csv").write_text("\n".join(lines))
    with pytest.raises(MalformedCsv, match="nav_history.csv") as exc_info:
        job(spark, tmp_path, tmp_path / "out")
    assert exc_info.value.reason == reason and not (tmp_path / "out").exists()


def test_rejected_files_are_not_staged_and_do_not_block_valid_files(spark, tmp_path):
    csv_contents = {
        "good.csv": "a,b\nNA,\n1",
        "wide.csv": "a,b\n1,2,",
        "both.csv": 'a\n1,2\n"',
        "blank.csv": "\n",
    }
    csv_contents |= {
        "01_nav.csv": "a,b\n2",
        "02_nav.csv": "a,b\n3",
        "UP.CSV": "a,source_file\n4,x",
        "latin.csv": "a\ncafé",
    }
    for name, content in (
        csv_contents | {"none.csv": "", "endless.csv": "x" * 200_000}
    ).items():
        (tmp_path / name).write_text(content, encoding="latin-1")
    assert collect_sorted(
        validate_and_stage_csv(spark, tmp_path, tmp_path / "out"),
        "delivery",
        "outcome",
        "row_count",
    ) == [
        ("01_nav.csv", "accepted", 1),
        ("02_nav.csv", "accepted", 1),
        ("UP.CSV", "accepted", 1),
        ("blank.csv", "no_header", 0),
        ("both.csv", "unclosed_quote", 0),
        ("endless.csv", "no_header", 0),
        ("good.csv", "accepted", 2),
        ("latin.csv", "not_utf8", 0),
        ("none.csv", "no_header", 0),
        ("wide.csv", "surplus_fields", 0),
    ]
    assert {
        part.parent.name for part in tmp_path.glob("out/accepted/*/*/*.parquet")
    } == {
        f"source_file={name}"
        for name in ("01_nav.csv", "02_nav.csv", "UP.CSV", "good.csv")
    }
    assert collect_sorted(
        read_accepted(spark, tmp_path / "out", "good.csv"), "a", "b"
    ) == [("1", None), ("NA", None)]
    assert collect_sorted(
        read_accepted(spark, tmp_path / "out").filter("a = '4'"),
        "source_file",
        "source_file1",
    ) == [("UP.CSV", "x")]


def test_discover_csv_assigns_unique_table_names(spark, tmp_path):
    for name in ("01_nav.csv", "02_nav.csv", "03_funds.csv", "UP.CSV", "_hidden.csv"):
        (tmp_path / name).touch()
    assert list(files.discover_csv(spark, tmp_path)) == [
        "01_nav.csv",
        "02_nav.csv",
        "funds",
        "UP",
    ]


def test_validate_and_stage_job_count_does_not_scale_with_file_count(spark, tmp_path):
    def count_spark_jobs(num_files: int) -> int:
        folder = tmp_path / str(num_files)
        folder.mkdir()
        for i in range(num_files):
            (folder / f"{i}.csv").write_text(
                ["a,b\n1,2\n", 'a,b\n1,"x\ny"\n', "a\n1,2\n"][i % 3]
            )
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        assert (
            validate_and_stage_csv(spark, folder, folder / "out").count() == num_files
        )
        return scheduler.numTotalJobs() - jobs_before

    # Raise the threshold to avoid the extra file-listing job Spark runs for each scan of many paths.
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    ):
        assert count_spark_jobs(0) and count_spark_jobs(90) <= count_spark_jobs(3) + 2


@pytest.mark.parametrize("split_bytes", ["9000", "1g"])
def test_line_ending_and_encoding_validation_is_independent_of_file_and_split_size(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(0), {}
    line_endings = {
        "lf": ["\n"],
        "cr": ["\r"],
        "crlf": ["\r\n"],
        "mixed": ["\n", "\r", "\r\n", "\n\r"],
    }
    for style, size, last_value in product(
        line_endings, (11, 5001), ("é", '"x\ny"', '"\rx\r\n\ny\r"')
    ):
        name, records = f"{style} {size} {len(last_value)}.csv", [
            *(f"{n},plain" for n in range(1, size)),
            f"{size},{last_value}",
        ]
        content = "".join(
            record + rng.choice(line_endings[style]) for record in ["n,text", *records]
        )
        (tmp_path / name).write_bytes(
            content.encode("utf-8-sig" if style == "crlf" else "utf-8")
        )
        (tmp_path / f"bad {name}").write_bytes(content.encode() + b"0,\xc3")
        expected[name] = records
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        validation = validate_folder(
            spark, tmp_path, files.list_csv_files(spark, tmp_path)
        )
    assert {validation.verdicts[f"bad {name}"].outcome for name in expected} == {
        "not_utf8"
    }
    assert validation.by_columns(expected) == {("n", "text"): list(expected)}
    numbered_records = [
        (name, *record)
        for name in sorted(expected)
        for record in enumerate(expected[name], 1)
    ]
    assert collect_sorted(validation.records(expected)) == numbered_records


def test_fractional_codes_and_extreme_exponents_are_cast_to_null(spark):
    values = ["7.6", "7.00", "7e0001", "1e-99999999", "9223372036854775807"]
    schema = "line_no long, amfi_code string, nav_date string, nav string"
    df = make_df(
        spark,
        schema,
        [(line_no, value, None, value) for line_no, value in enumerate(values)],
    )
    expected = [
        (None, "7.6000"),
        (7, "7.0000"),
        (70, "70.0000"),
        (None, None),
        (2**63 - 1, None),
    ]
    assert [
        row[1::2]
        for row in collect_sorted(files.conform_to_schema(df, datasets.NAV_HISTORY))
    ] == expected
    doubles_df = df.filter("line_no < 2").withColumn(
        "amfi_code", df.amfi_code.cast("double")
    )
    assert collect_sorted(
        files.conform_to_schema(doubles_df, datasets.NAV_HISTORY), "amfi_code"
    ) == [(None,), (7,)]


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path, small_splits):
    for name, numbers in {
        "a.csv": range(1, 300),
        "b.csv": range(300, 5000),
        "c.csv": range(5000, 5050),
    }.items():
        (tmp_path / name).write_text("n\n" + "".join(f"{n}\n" for n in numbers))
    df = read_csv(spark, tmp_path, numbered=True)
    assert collect_sorted(df, "line_no", "int(n)") == [(n, n) for n in range(1, 5050)]
    assert collect_sorted(df.filter("n = '4321'"), "line_no") == [(4321,)]


def test_line_numbers_are_stable_when_parallelism_drops_between_passes(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(1, 5001))
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        validation = validate_path(spark, f"{tmp_path}/numbers.csv")
        records_df = validation.records(validation.verdicts).drop("source_file")
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
            assert collect_sorted(records_df) == [(n, str(n)) for n in range(1, 5001)]


def test_source_columns_are_mapped_by_header_name(spark, tmp_path):
    (tmp_path / "02_nav_history.csv").write_text(
        "nav,date,amfi_code,note\n1.5,2024-01-02,7.0,x\nNaN,soon,seven,y\n"
    )
    df = files.read_raw_from_folder(spark, tmp_path, datasets.NAV_HISTORY)
    assert df.columns == ["line_no", "amfi_code", "nav_date", "nav"]
    assert collect_sorted(df) == [
        (1, 7, "2024-01-02", "1.5000"),
        (2, None, "soon", None),
    ]


def test_rejects_parquet_without_line_numbers(spark, tmp_path):
    make_df(spark, "amfi_code bigint", [(1,)]).write.parquet(
        f"{tmp_path}/fund_master.parquet"
    )
    with pytest.raises(
        SparkRuntimeException, match="fund_master has a row without line_no"
    ):
        files.read_raw_from_folder(spark, tmp_path, datasets.FUND_MASTER).collect()


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    required_columns = [
        field.name for field in datasets.FUND_MASTER.fields if field.required
    ]
    df = spark.range(1).selectExpr(
        "id AS line_no", *(f"'1' AS {name}" for name in required_columns)
    )
    assert files.conform_to_schema(
        df, datasets.FUND_MASTER
    ).first().exit_load_pct == Decimal(0)
    explicit_null_df = df.selectExpr("*", "string(NULL) AS exit_load_pct")
    assert (
        files.conform_to_schema(explicit_null_df, datasets.FUND_MASTER)
        .first()
        .exit_load_pct
        is None
    )
    with pytest.raises(ValueError, match="required column plan"):
        files.conform_to_schema(df.drop("plan"), datasets.FUND_MASTER)


def test_replace_table_removes_old_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        files.replace_table(make_df(spark, "v int, p int", [(1, 1)]), tmp_path, ["p"])
        assert listed(
            files.replace_table(
                make_df(spark, "v int, p int", [(2, 2)]), tmp_path, ["p"]
            )
        ) == [(2, 2)]


def test_jdbc_export_passes_mode_and_batching_to_spark(spark):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        write_jdbc(
            spark.range(1), "jdbc:example", "funds", mode="replace", connections=2
        )
    mock_jdbc.assert_called_once_with(
        "jdbc:example",
        "funds",
        "overwrite",
        {"batchsize": "1000", "numPartitions": "2", "truncate": "true"},
    )
