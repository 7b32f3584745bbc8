"""JDBC export to a relational database, for tools that cannot read Parquet."""

from pyspark.sql import DataFrame

SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 1000,
    connections: int = 8,
    **properties: str,
) -> None:
    """Insert rows in batches over at most `connections` parallel connections.

    `replace` truncates the table, preserving its constraints and indexes. `properties`, such as
    `user`, are passed to the JDBC driver, whose JAR must be on Spark's classpath. Each
    connection commits independently, so retry a failed write with `replace`, not `append`.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {tuple(SAVE_MODES)}")
    write_options = {
        "batchsize": str(batch_size),
        "numPartitions": str(connections),
        "truncate": "true",
    }
    df.write.jdbc(url, table, SAVE_MODES[mode], write_options | properties)
