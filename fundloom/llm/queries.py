"""Queries that run each corpus operator on a directory of tables, called as `query(spark, data_dir)`.

The directory contains the Parquet tables `documents`, `pages`, `embeddings` and `conversations`. Large outputs,
such as text and token ids, are reported by size and digest. A `<QUERY>_SQL` constant is the DuckDB reference
query for the columns that can be expressed in SQL; the tests check that both give the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from fundloom.llm import bpe
from fundloom.llm.collocations import collocations
from fundloom.llm.conversations import repair_conversations
from fundloom.llm.language_id import fit_language_model
from fundloom.llm.near_duplicates import near_duplicate_groups
from fundloom.llm.neighbours import nearest_neighbours
from fundloom.llm.packing import ID_BYTES, pack
from fundloom.llm.quality_classifier import fit_quality_classifier
from fundloom.llm.quality_rules import score_by_rules
from fundloom.llm.repeated_passages import remove_repeats
from fundloom.llm.runtime import stored
from fundloom.llm.token_files import read_token_files, write_token_files
from fundloom.llm.tokenizing import get_tokenizer_path
from fundloom.llm.warc import read_warc, write_warc
from fundloom.llm.word_bpe import Vocabulary
from fundloom.operators.joins import lookup
from fundloom.session import create_scratch_dir
from fundloom.sources import folders

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_ID_DIGESTS = (
    "CAST(size(ids) AS long) AS n_tokens",
    "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.85 on five-word shingles, and flag one per cluster to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


MINHASH_NEAR_DEDUP_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a linear model trained on heuristic labels from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_quality_classifier(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag which to keep by a weighted vote of the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = score_by_rules(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


QUALITY_RULES_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
    FROM worded
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier; return removal stats and a digest of the remaining bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with duplicates as revisit records, then read them back and summarize each payload."""
    out_dir = out_dir or create_scratch_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), out_dir)
    records = read_warc(spark, out_dir).selectExpr(
        "CAST(headers['page-id'] AS long) AS page_id",
        "CAST(length(payload) AS long) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "coalesce(refers_to, record_id) AS holder",
    )
    records = stored(records, "records")
    responses = records.filter("record_type = 'response'")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    return responses.unionByName(
        lookup(revisits, originals, ["holder"]), allowMissingColumns=True
    ).drop("holder")


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def token_id_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read them back and summarize each document."""
    out_dir = out_dir or create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        out_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, out_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each document piece."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level tokens and return one row per piece, with its `ids`."""
    sequences = pack(docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=1, length=2048)
    ids_expr = f"substring(ids, CAST({ID_BYTES} * offset + 1 AS int), CAST({ID_BYTES} * length AS int))"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", expr(ids_expr)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE; return digests of the token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return round_tripped.selectExpr(
        "doc_id", *_ID_DIGESTS, "sha2(decoded, 256) AS decoded_sha256"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring collocations of two to four words per language."""
    return collocations(read_table(spark, data_dir, "documents"), top=2000)


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, count(*) AS a
    FROM (SELECT lang, unnest(flatten([
              [array_to_string(words[i : i + more], ' ') FOR i IN range(1, len(words) - more + 1)] FOR more IN range(4)
          ])) AS phrase FROM pieces)
    GROUP BY ALL HAVING a >= 30
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM (SELECT *, string_split(phrase, ' ') AS words FROM counts)
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r, 2000000::HUGEINT * cuts.a // (l + r) AS score
    FROM cuts JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
              JOIN counts rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r,
       n::BIGINT AS n, score::BIGINT AS score
FROM scored JOIN (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM counts longer
    WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase AND 100 * longer.a >= 80 * scored.a
      AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
"""


def repair_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost repair to each conversation and return its turns with alternating roles."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def distinct_word_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct word once, reassemble and decode each document's token ids, and return digests."""
    vocabulary = Vocabulary(spark, get_tokenizer_path(MULTILINGUAL_RANKS))

    def compute_digests(encoded: DataFrame) -> DataFrame:
        decoded = vocabulary.decode(encoded.selectExpr("*", *_ID_DIGESTS))
        return decoded.selectExpr(
            "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
        )

    return vocabulary.encode(
        read_table(spark, data_dir, "documents"), then=compute_digests
    )
