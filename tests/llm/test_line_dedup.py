from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from claimcast.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect, documents, lower, edge_case_rows, random_text

ADDED_COLUMNS = "n_lines", "n_dropped", "kept_text"


def brute_force(rows):
    def normalise(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= 40:
                doc_ids_by_line[normalise(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if max_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, text, len(lines), len(lines) - len(retained), "\n".join(retained)


def test_applies_length_and_frequency_thresholds_and_keeps_line_in_highest_id_doc(
    spark,
):
    common = "é" * 39 + "a"
    short = "é" * 39
    rare = "r" * 40
    rows = [(i, f"{common}\n{short}\n{rare}\n{rare}") for i in range(4)]
    rows += [(9, f" {short}A\r\n{short}\n{common}")]
    result = remove_repeated_lines(documents(spark, rows))
    by_id = {row[0]: row[2:] for row in collect(result, *ADDED_COLUMNS)}
    assert by_id[0] == by_id[3] == (4, 1, f"{short}\n{rare}\n{rare}")
    assert by_id[9] == (3, 0, rows[-1][1])


def test_edge_cases_and_hot_key_match_brute_force_with_salted_joins(spark, at_scale):
    hot_line, accented = random_text(1, 30), "é" * 50
    rows = edge_case_rows() + [
        (i, f"{hot_line}\n\n{random_text(i % 9, 12)}\n\t{hot_line} ") for i in range(42)
    ]
    rows += [(i, accented.upper() if i % 2 else accented) for i in range(50, 58)] + [
        (60, hot_line)
    ]
    result = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(collect(result, *ADDED_COLUMNS), brute_force(rows))


def test_empty_table(spark):
    assert collect(remove_repeated_lines(documents(spark, [])), *ADDED_COLUMNS) == []


def test_skewed_duplicate_rows_are_split_across_partitions(spark, at_scale, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    is_duplicate = col("id") % 3 == 0
    duplicate_text = " ".join(map(str, range(3000)))
    docs = spark.range(0, 1200, numPartitions=12).select(
        when(is_duplicate, 0).otherwise(col("id")).alias("doc_id"),
        when(is_duplicate, duplicate_text).otherwise("footer " * 10).alias("text"),
    )
    aggs = count("*"), F.sum("n_dropped"), count_if(col("kept_text") == duplicate_text)
    per_partition = (
        remove_repeated_lines(docs).groupBy(spark_partition_id()).agg(*aggs).collect()
    )
    _, n_rows, n_dropped, n_duplicates = zip(*per_partition)
    assert (sum(n_rows), sum(n_dropped), sum(n_duplicates)) == (1200, 799, 400)
    assert max(n_duplicates) < 200
