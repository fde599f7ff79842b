"""Read incoming text files into a DataFrame of numbered lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimcast.operators.joins import lookup_join
from claimcast.sources.tables import CATALOG_PREFIX, is_parquet, read_input
from claimcast.sources.workspace import stage

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def number_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files as ``file_name, line_no, line_text``, with 1-based line numbers.

    Large files are split into blocks that are read in parallel. Lines are numbered within each
    block, then offset by the cumulative line count of the preceding blocks in the file.
    """
    text_df = spark.read.text(paths)
    name_counts = Counter(path.rpartition("/")[2] for path in text_df.inputFiles())
    if duplicates := sorted(
        name for name, n_files in name_counts.items() if n_files > 1
    ):
        raise ValueError(
            f"files are told apart by name, but several are named {duplicates[0]}"
        )
    # Stage the lines because a second scan might split the files into different blocks.
    lines = stage(
        text_df.selectExpr(
            f"{_FILE_NAME} AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "block", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    return lookup_join(lines, block_offsets, ["file_name", "block"]).selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each file's ``path``, ``file_name`` and ``stamp`` (size, mtime) without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr(
            "path",
            f"{_FILE_NAME} AS file_name",
            "concat(length, '@', unix_micros(modificationTime)) AS stamp",
        )
    )


def is_lines_table(location: str) -> bool:
    """Return whether a location is a catalog or Parquet table of lines rather than raw files."""
    return location.startswith(CATALOG_PREFIX) or is_parquet(location)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read numbered lines from a folder of CSV files or from an existing lines table."""
    return (
        read_input(spark, location)
        if is_lines_table(location)
        else number_lines(spark, location)
    )
