"""Input normalization for the operators: text sanitization and deduplication by id."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest `content_column` value for each id.

    Ids are nearly always unique already. Uniqueness is checked on the id column alone, so the content
    is shuffled only when there are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    rank_column = f"place_{uuid.uuid4().hex}"
    window = Window.partitionBy(id_column).orderBy(
        col(content_column).desc(), struct("*").cast("string")
    )
    return (
        df.withColumn(rank_column, row_number().over(window))
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, selected by `deduplicate_by_id`, with a non-null `text`."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
