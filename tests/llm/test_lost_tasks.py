"""Tests that files written directly by tasks contain each record exactly once after task failures and retries."""

from pyspark import TaskContext

from fundloom.llm.queries import BYTE_TOKENIZER
from fundloom.llm.token_files import read_token_files, write_token_files
from fundloom.llm.tokenizing import get_tokenizer_path
from fundloom.llm.warc import read_warc, write_warc
from tests.support import collect_sorted

ROWS = 300


def flaky_texts(spark):
    """Return numbered texts from tasks that fail on their first attempt, after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Lost on purpose")

    texts = spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    return texts.mapInArrow(fail_first_attempt, texts.schema)


def test_warc_contains_each_page_once_after_task_retry(spark, tmp_path):
    pages = flaky_texts(spark).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    assert write_warc(pages, str(tmp_path)) == ROWS
    records = read_warc(spark, str(tmp_path)).filter("record_type = 'response'")
    assert collect_sorted(records, "int(headers['page-id'])") == [
        (page_id,) for page_id in range(ROWS)
    ]


def test_token_files_contain_each_document_once_after_task_retry(spark, tmp_path):
    write_token_files(
        flaky_texts(spark), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), end_id=1
    )
    assert collect_sorted(read_token_files(spark, str(tmp_path)), "doc_id") == [
        (doc_id,) for doc_id in range(ROWS)
    ]
