"""Remove boilerplate by deduplicating long lines that appear in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    size,
    split,
    transform,
)

from claimcast.llm.columns import (
    ascii_lower,
    bind_once,
    text_digest,
    indices,
    null_to_empty,
    row_key,
    isolate_passthrough_columns,
)
from claimcast.llm.staging import join_lookup_table, materialise

_WHITE_SPACE = " \t\n\v\f\r"


def _join_kept_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(indices(size(lines)), dropped_positions)
    return array_join(transform(kept_positions, lambda position: lines[position]), "\n")


def remove_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except from the highest ``doc_id``.

    Appends ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``. Text is split on line
    feeds, and lines are trimmed and ASCII-lowercased for comparison. Lines with fewer than
    ``min_chars`` code points after trimming are always kept.

    A null or empty text is one empty line. Rows sharing an id count as one document. Rows with a
    null id do not count towards document frequency, but still have frequent lines removed.
    """
    docs, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    docs = docs.withColumn("row", row_key())
    lines = split(null_to_empty("text"), "\n")
    stripped = btrim("line", lit(_WHITE_SPACE))
    long_lines = materialise(
        docs.select("row", "doc_id", posexplode(lines).alias("position", "line"))
        .filter(length(stripped) >= min_chars)
        .withColumn("line", text_digest(ascii_lower(stripped)))
    )
    frequent_lines = (
        long_lines.groupBy("line")
        .agg(count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped_by_row = (
        join_lookup_table(long_lines, frequent_lines, "line")
        .filter(col("keeper").isNotNull() & ~col("keeper").eqNullSafe(col("doc_id")))
        .groupBy("row")
        .agg(collect_set("position").alias("dropped"))
    )
    dropped_positions = coalesce("dropped", array())
    # Materialise first: Spark only splits a skewed join key if no aggregate feeds the join directly.
    result = docs.join(materialise(dropped_by_row), "row", "left").withColumns(
        {
            "n_lines": size(lines).cast("long"),
            "n_dropped": size(dropped_positions).cast("long"),
            "kept_text": bind_once(
                lines,
                lambda line_array: _join_kept_lines(line_array, dropped_positions),
            ),
        }
    )
    return restore(result, "n_lines", "n_dropped", "kept_text")
