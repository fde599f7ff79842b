"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns. Null text is treated as empty, null and duplicate ids are allowed, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from claimcast.llm.columns import isolate_passthrough_columns
from claimcast.llm.decontamination import find_benchmark_overlap
from claimcast.llm.jaccard_join import drop_near_duplicates
from claimcast.llm.line_dedup import remove_repeated_lines
from claimcast.llm.packing import chunk_documents, pack_chunks
from claimcast.llm.queries import PACKING_TOKENIZER, fit_quality_model
from claimcast.llm.staging import materialise
from claimcast.llm.tokenizing import tokenizer_path
from claimcast.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all are kept."""
    docs, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    return restore(
        fit_quality_model(spark, docs, sf_dir).score(docs).filter("predicted = 1")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently repeated lines from ``text`` and update ``n_chars``, keeping all rows."""
    docs, restore = isolate_passthrough_columns(docs, "doc_id", "text", "n_chars")
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    updated_columns = {
        name: when(col("n_dropped") > 0, value).otherwise(col(name))
        for name, value in updates.items()
        if name in docs.columns
    }
    return restore(remove_repeated_lines(docs).withColumns(updated_columns))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    docs, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    flagged = find_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return restore(flagged.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, token checksum, sequence and offset."""
    chunks = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
