"""Text corpus preprocessing for language-model training.

Filtering is in `language_id`, `quality_rules` and `quality_classifier`; deduplication in
`near_duplicates` and `repeated_passages`; tokenization in `bpe`, `word_bpe`, `token_files` and `packing`;
web archives in `warc`; vector search in `neighbours`; phrases in `collocations`; chat logs in
`conversations`. `queries` applies each of them to a folder of tables.

Spark handles all partitioning and shuffling. Tasks process bounded-size chunks with numpy and
Arrow. Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor
loss. Nothing else in the library depends on this package.
"""
