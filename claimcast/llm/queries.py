"""Queries that run the corpus operators on the tables in a data directory with standard settings.

Text and token ids are returned as hashes, which is sufficient to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from claimcast.llm.decontamination import find_benchmark_overlap
from claimcast.llm.jaccard_join import link_similar_documents
from claimcast.llm.language_model import score_with_ngrams
from claimcast.llm.line_dedup import remove_repeated_lines
from claimcast.llm.packing import chunk_documents, pack_chunks
from claimcast.llm.quality import RuleEnsemble
from claimcast.llm.substring_dedup import remove_repeated_passages
from claimcast.llm.token_files import TokenStore
from claimcast.llm.tokenizing import tokenizer_path
from claimcast.llm.url_filter import UrlRule, count_words, classify_urls
from claimcast.sources.tables import read_table
from claimcast.sources.workspace import scratch_folder

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to the given fold. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and summarise the result per document."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarise each document."""
    deduped = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block, using word counts from the pages to segment hosts."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, count_words(pages, "html")).select(
        "page_id", "host", "path", "rule", "verdict", "block_odds"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word count and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    clusters = link_similar_documents(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    is_held_out = _in_fold(2, 7)
    result = score_with_ngrams(
        read_table(spark, data_dir, "documents"), trains=~is_held_out
    )
    return result.scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(result.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and summarise each one."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(STORAGE_TOKENIZER)
    store = TokenStore.write(docs, scratch_folder(spark), tokenizer_file, end_id=2)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Fit a classifier on the quality labels in ``data_dir``, holding out a third for testing."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return RuleEnsemble.fit(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's prose quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )
