"""Skew-tolerant many-to-one joins between fact and dimension tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fundloom.functions.expressions import literal, named_columns, is_in
from fundloom.operators.frames import (
    fits_single_partition,
    repartition_by_row_count,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from fundloom.session import materialize

# Fraction of rows at which a key counts as hot, which allows at most 100 hot keys.
HOT_SHARE = 0.01
ROW_OVERHEAD_BYTES = 16
BIN_DAYS = 16
# Bitmap size in 64-bit words. Rejects 90% of non-matching keys for up to a million keys, and fewer beyond that.
SIEVE_WORDS = 1 << 18


def lookup(
    facts: DataFrame,
    details: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed `facts` to `details`, a dimension table with few rows per key.

    Spark broadcasts `details` if it is under the broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions across tasks, but only if both sides come directly
    from a shuffle. If `details` was just grouped by the join key, it would keep its partitioning
    and prevent the split, so it is rebalanced first.
    """
    details = details.hint("rebalance")
    if not nulls_match:
        return facts.join(details, list(on), how)
    key_aliases = {key: f"_detail_{key}" for key in on}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return facts.join(
        details.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def adaptive_lookup(
    facts: DataFrame,
    details: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    reused: bool = False,
) -> DataFrame:
    """Like `lookup`, but profile the data to choose a join strategy. Intended for very large fact tables.

    `details`, which should be cheap to scan, is broadcast if its measured size is within the
    session's threshold. Otherwise, one pass over `facts` detects the hot keys. Their rows are
    salted across all partitions, and only the matching `details` rows are replicated.
    In that case, `reused` materializes the result so that `facts` is shuffled only once.
    The join keys must have the same types on both sides.
    """
    if fits_broadcast(details):
        return facts.join(broadcast(details), list(on), how)
    salted_facts, replicated_details = _salt_hot_keys(
        facts, details, on, get_shuffle_partitions(facts)
    )
    joined = salted_facts.join(
        replicated_details.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")
    return materialize(joined, "joined") if reused else joined


def _salt_hot_keys(
    facts: DataFrame, details: DataFrame, on: Sequence[str], width: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot-key fact one of `width` `_salt` values, and replicate the matching details for every value."""
    key_hash = f"xxhash64({', '.join(on)})"
    (hot_keys,) = (
        facts.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_SHARE).first()
    )
    num_salts = f"if({is_in(key_hash, hot_keys)}, {width}L, 1L)"
    # Hashing the partition id spreads out exact duplicates. Unlike a random number or row position,
    # it is stable across task retries. The salt must be non-nullable, or Spark would evaluate
    # every column a second time just to filter on it.
    salted_facts = facts.selectExpr(
        "*",
        f"coalesce(pmod(xxhash64(spark_partition_id(), *), {num_salts}), 0) AS _salt",
    )
    return salted_facts, details.selectExpr(
        "*", f"explode(sequence(0L, {num_salts} - 1)) AS _salt"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within the session's broadcast threshold. The input should be cheap to scan."""
    (size_bytes,) = rows.selectExpr(
        f"sum(octet_length(CAST(struct(*) AS string)) + {ROW_OVERHEAD_BYTES})"
    ).first()
    return (size_bytes or 0) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if `rows` passes `fits_broadcast`, and a sort-merge join otherwise."""
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def prefilter_by_key_bitmap(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter to rows whose `column` value is in `keys`, allowing false positives, without shuffling `rows`.

    The keys are broadcast as a hash bitmap whose size is bounded regardless of the key count.
    """
    if rows.schema[column].dataType != keys.schema[column].dataType:
        # Equal values of different types have different hashes.
        return rows
    word_index = f"pmod(shiftright(xxhash64({column}), 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({column}) & 63))"
    bitmap = keys.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )


def get_existing_rows(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `target` rows whose key also appears in `incoming`.

    Comparing an incoming batch with these rows instead of the full table lets a small batch be broadcast,
    so the table is scanned but never shuffled.
    """
    return target.join(incoming.selectExpr(*key).distinct(), list(key), "left_semi")


def get_new_rows(
    incoming: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose key is not in `target`. Existing rows take precedence on conflict."""
    return incoming.join(
        get_existing_rows(target, incoming, key), list(key), "left_anti"
    )


def as_of_join(
    events: DataFrame,
    series: DataFrame,
    key: str,
    event_date: str,
    series_date: str,
    end_date: date,
    row_count: int = 0,
) -> DataFrame:
    """Join each event to the latest `series` row with the same key, dated on or before the event.

    `series` has one row per key and date, so the number of dates bounds each window partition. Events before
    their key's first series row, or after `end_date`, are dropped.

    Dates are grouped into short bins, and each series row is replicated to every bin in its validity interval.
    This gives an equi-join that compares each event with only the few rows in its bin and distributes a hot
    key across all its bins. Given the combined `row_count` of both sides, the join is partitioned to bound
    the rows per task, and one pass over the events detects the hot bins to salt.
    """
    end_literal = literal(end_date)
    next_date = f"lead({series_date}) OVER (PARTITION BY {key} ORDER BY {series_date})"
    intervals = (
        series.filter(f"{series_date} <= {end_literal}")
        .selectExpr(
            "*", f"coalesce(date_sub({next_date}, 1), {end_literal}) AS _last_day"
        )
        .selectExpr(
            "*", f"explode(sequence({_bin(series_date)}, {_bin('_last_day')})) AS _bin"
        )
    )
    events, join_keys = events.selectExpr("*", f"{_bin(event_date)} AS _bin"), [
        key,
        "_bin",
    ]
    if not fits_single_partition(row_count):
        salted_dfs, join_keys = _salt_hot_keys(
            events, intervals, join_keys, estimate_num_partitions(events, row_count)
        ), [*join_keys, "_salt"]
        events, intervals = (
            repartition_by_row_count(df, row_count, *join_keys) for df in salted_dfs
        )
    # Both sides grow with the data and are far larger than their file sizes suggest, so neither is broadcast.
    joined = events.join(intervals.hint("merge"), join_keys)
    return joined.filter(f"{event_date} BETWEEN {series_date} AND _last_day").drop(
        *join_keys[1:], "_last_day"
    )


def _bin(day: str) -> str:
    return f"floor(unix_date({day}) / {BIN_DAYS})"
