"""Parse NAV API responses and land one price file per scheme.

A valid body is a JSON object whose `data` array holds `{"date": "31-12-2025", "nav": "12.3456"}` records.
Parsing never raises: an invalid response yields no records.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import day_first_date
from fundloom.functions.expressions import named_columns
from fundloom.functions.numbers import parse_decimal
from fundloom.operators.dedupe import keep_first, keep_last
from fundloom.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    repartition_for_fanout,
)
from fundloom.session import materialize
from fundloom.sources import folders
from fundloom.sources.csv_files import CSV_OPTIONS
from fundloom.sources.datasets import NAV_FEED_SCHEMA

RECORDS_SCHEMA = "array<struct<date: string, nav: string>>"
FETCHED_PRICE_SCHEMA = (
    "amfi_code bigint, nav_date date, nav decimal(12,4), fetch_id bigint"
)

# Prefix for each scheme's output name, and the name of the index table that lists the outputs.
OUTPUT_PREFIX = "live_nav_"
LANDING_INDEX = "_index"

# Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the body in an
# array followed by a sentinel, which is the second element only if the body is exactly one well-formed value.
# The sentinel is random so that a response body cannot spoof it.
_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_PARSED_WITH_SENTINEL = f"""from_json(concat('[', body, ',"{_SENTINEL}"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
_IS_SINGLE_JSON_VALUE = f"array_position({_PARSED_WITH_SENTINEL}, '{_SENTINEL}') = 2"
_IS_VALID_RESPONSE = (
    rf"http_status < 400 AND body RLIKE r'\A\s*[{{]' AND {_IS_SINGLE_JSON_VALUE}"
)

# from_json rejects an array with a non-object element; the slower variant parser nulls only that element.
_RECORDS_FROM_JSON = f"from_json(body, 'data {RECORDS_SCHEMA}').data"
_RECORDS_FROM_VARIANT = (
    f"try_variant_get(try_parse_json(body), '$.data', '{RECORDS_SCHEMA}')"
)

# Parsed records: null for a failed response, and an empty array if it has no `data` array.
_RECORDS = f"CASE WHEN {_IS_VALID_RESPONSE} THEN coalesce({_RECORDS_FROM_JSON}, {_RECORDS_FROM_VARIANT}, array()) END"
_PRICE = parse_decimal("record.nav", 12, 4)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses from Parquet."""
    return spark.read.schema(NAV_FEED_SCHEMA).parquet(str(path))


def summarize_feed(responses: DataFrame) -> DataFrame:
    """Return each fetch's status (`ok`, `empty` or `error`), record count, and first and last date strings."""
    summary = with_columns(responses, records=_RECORDS).selectExpr(
        "fetch_id",
        "amfi_code",
        "scheme_name",
        "CASE WHEN records IS NULL THEN 'error' WHEN size(records) > 0 THEN 'ok' ELSE 'empty' END AS status",
        "coalesce(array_size(records), 0) AS record_count",
        "try_element_at(records, 1).date AS first_date",
        "try_element_at(records, -1).date AS last_date",
    )
    return summary.distinct()


def feed_records(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record. Dates remain strings, and a non-numeric `nav` becomes null."""
    return _explode_records(responses, _RECORDS, "fetch_id")


def feed_prices(responses: DataFrame) -> DataFrame:
    """Return the records with a valid date and a positive price."""
    parsed = with_columns_no_pushdown(
        feed_records(responses), nav_date=day_first_date("date_text"), nav="nav"
    )
    return parsed.drop("date_text").filter("nav_date IS NOT NULL AND nav > 0")


def first_fetched_prices(responses: DataFrame) -> DataFrame:
    """Deduplicate prices by scheme and date, keeping the first record from the earliest fetch."""
    earliest = keep_first(
        feed_prices(responses),
        ["amfi_code", "nav_date"],
        "struct(fetch_id, list_position)",
    )
    return earliest.selectExpr("amfi_code", "nav_date", "nav", "fetch_id")


def get_latest_fetched_prices(responses: DataFrame) -> DataFrame:
    """Deduplicate prices by scheme and date, keeping the first record from the latest fetch."""
    latest = keep_last(
        feed_prices(responses),
        ["amfi_code", "nav_date"],
        "struct(fetch_id, -list_position)",
    )
    return latest.selectExpr("amfi_code", "nav_date", "nav", "fetch_id")


def get_latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the `records` and `output_name` of the latest non-empty fetch for each scheme."""
    parsed = responses.selectExpr(
        "amfi_code",
        "fetch_id",
        f"concat('{OUTPUT_PREFIX}', replace(lower(scheme_name), ' ', '_')) AS output_name",
        f"{_RECORDS} AS records",
    )
    # Rank usable responses highest instead of pre-filtering, so each body is parsed only once.
    has_records = "(size(records) > 0) IS TRUE"
    return keep_last(parsed, ["amfi_code"], f"struct({has_records}, fetch_id)").filter(
        has_records
    )


def land_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Write each scheme's latest usable response as CSV to `scheme=<code>`, and return its records.

    Only partitions for schemes with a usable response are overwritten, and never by an older fetch.
    Output is partitioned by code because names are neither unique nor stable. The `_index` table
    records the `output_name` and `fetch_id` of every landed response.
    """
    index_path = folders.join(out_dir, LANDING_INDEX)
    latest = materialize(
        _drop_stale_responses(get_latest_usable_responses(responses), index_path),
        "responses",
    )
    # Write the index first: after a failure between the writes, a retry can land the same fetch but not an older one.
    latest.drop("records").write.mode("append").parquet(index_path)
    output_df = (
        _explode_records(repartition_for_fanout(latest, "amfi_code"), "records")
        .selectExpr(
            "amfi_code AS scheme",
            "list_position",
            "amfi_code",
            "date_text AS date",
            "nav",
        )
        .sortWithinPartitions("scheme", "list_position")
        .drop("list_position")
    )
    writer = output_df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **CSV_OPTIONS
    )
    writer.partitionBy("scheme").csv(str(out_dir))
    return _explode_records(latest, "records", "fetch_id", "output_name")


def _drop_stale_responses(latest: DataFrame, index_path: str) -> DataFrame:
    spark = latest.sparkSession
    if not folders.exists(spark, index_path):
        return latest
    index = spark.read.schema("amfi_code bigint, fetch_id bigint").parquet(index_path)
    high_water_marks = index.groupBy("amfi_code").agg(
        *named_columns(landed_id="max(fetch_id)")
    )
    joined = latest.join(high_water_marks, "amfi_code", "left")
    return joined.filter("landed_id IS NULL OR fetch_id >= landed_id").drop("landed_id")


def _explode_records(
    responses: DataFrame, records_expr: str, *extra_columns: str
) -> DataFrame:
    exploded = responses.selectExpr(
        "amfi_code", *extra_columns, f"posexplode({records_expr}) AS (position, record)"
    )
    return exploded.selectExpr(
        "amfi_code",
        "position + 1 AS list_position",
        *extra_columns,
        "record.date AS date_text",
        f"{_PRICE} AS nav",
    )
