"""Readers for claim tables and the writer for predictions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claimcast.functions.sqltext import quoted
from claimcast.schema import is_categorical
from claimcast.sources import files

CATALOG_PREFIX = "table:"

# Limits how much data is reprocessed when a stream stops partway through a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

# A multiline CSV file is read by a single task. This limit keeps a claims file to about 80 MB.
MAX_ROWS_PER_UNSPLITTABLE_FILE = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class CsvFormat:
    """CSV options: the null marker and whether quoted fields may contain line breaks.

    The defaults suit external files: empty fields are null and each line is one row, which keeps
    the files splittable across tasks.
    """

    null_marker: str = ""
    multi_line: bool = False

    @property
    def options(self) -> dict:
        base_options = {"header": True, "escape": '"', "nullValue": self.null_marker}
        multi_line_options = {"multiLine": True, "lineSep": "\n", "quoteAll": True}
        return base_options | multi_line_options if self.multi_line else base_options


PLAIN_CSV = CsvFormat()
# Preserves empty strings and line breaks. Only a string equal to the marker is read back as null.
LOSSLESS_CSV = CsvFormat(null_marker="\\N", multi_line=True)


def _infer_csv_schema(reader: DataFrameReader, path: str) -> StructType:
    inferred_df = reader.csv(path, inferSchema=True)
    types = {field.name: field.dataType for field in inferred_df.schema}
    string_columns = [
        c for c in types if types[c] == StringType() and not is_categorical(c)
    ]
    if string_columns:
        # Spark infers all-null columns as strings. Treat them as numeric instead.
        counts = inferred_df.selectExpr(
            *(f"count({quoted(c)})" for c in string_columns)
        ).first()
        for name in (c for c, count in zip(string_columns, counts) if not count):
            types[name] = LongType() if name == "id" else DoubleType()
    types |= dict.fromkeys(filter(is_categorical, types), StringType())
    return StructType([StructField(*field) for field in types.items()])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    csv_format: CsvFormat = PLAIN_CSV,
) -> DataFrame:
    """Read CSV files that share a header and column order. A mismatched header is an error.

    If no schema is given it is inferred, which costs an extra pass. Categorical columns stay
    strings even if they look numeric, so that ``01`` and ``1`` remain distinct levels.
    """
    reader = spark.read.options(enforceSchema=False, **csv_format.options)
    return reader.csv(
        path, schema=_infer_csv_schema(reader, path) if schema is None else schema
    )


def read_input(
    spark: SparkSession, location: str, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Read ``table:<catalog name>``, a ``.parquet`` path, or otherwise CSV with a header."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if is_parquet(location):
        return spark.read.parquet(location)
    return read_csv(spark, location, csv_format=csv_format)


def is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The streaming file source rejects a single-file path but accepts a glob that matches one file.
    escaped_name = files.escape_glob(name).replace(",", "\\,")
    pattern = f"{files.escape_glob(parent)}{separator}{{{escaped_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, using Arrow to avoid needing a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    csv_format: CsvFormat = PLAIN_CSV,
) -> None:
    """Overwrite a folder with CSV files, including headers and preserving whitespace.

    Single-file output uses ``repartition(1)`` so that the upstream stages still run in parallel.
    """
    writer = (df.repartition(1) if single_file else df).write.options(
        **csv_format.options
    )
    if csv_format.multi_line and not single_file:
        writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_UNSPLITTABLE_FILE)
    writer.csv(
        path, "overwrite", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Export predicted losses as CSV with the header ``id,loss``."""
    write_csv(predictions.select("id", "loss"), path, single_file)
