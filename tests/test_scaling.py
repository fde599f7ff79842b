"""Scalability tests for query plans and operators."""

import contextlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from claimcast.operators import joins, ledger
from claimcast.operators.features import FeatureSet, prepare_claims
from claimcast.operators.ordering import running_totals
from claimcast.operators.vocabulary import Vocabulary
from claimcast.plans import evaluation, inputs
from claimcast.schema import CATEGORICALS
from claimcast.sources.models import load_saved_linear, load_saved_trees
from claimcast.sources.tables import read_table
from claimcast.streaming.job import deduplicate_stream
from tests.comparing import assert_same_rows


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_linear_scoring_and_encoding_avoid_shuffles_and_python_udfs(spark, small_dir):
    prepared = inputs.prepare_with_pooled_vocabulary(spark, small_dir)
    scored_df = load_saved_linear(spark, small_dir).score(prepared.scoring)
    for plan in (
        get_query_plan(scored_df),
        get_query_plan(prepared.features.assemble(prepared.scoring)),
    ):
        assert "Exchange" not in plan and "Python" not in plan


def test_tree_scoring_avoids_shuffles(spark, small_dir):
    model = load_saved_trees(spark, small_dir, "forest")
    scored_df = model.score(inputs.read_complete_scoring(spark, small_dir))
    assert "Exchange" not in get_query_plan(
        scored_df
    ) and "BatchEvalPython" not in get_query_plan(scored_df)


def test_regression_metrics_prune_unused_columns(spark, small_dir):
    plan = get_query_plan(evaluation.regression_metrics(spark, small_dir))
    assert "struct<estimator:string,estimate:double,loss:double>" in plan


def test_largest_errors_apply_top_k_before_shuffle(spark, small_dir):
    plan = get_query_plan(evaluation.largest_errors_per_segment(spark, small_dir))
    assert plan.index("MapInArrow") > plan.rindex("Exchange")


def test_vocabulary_job_count_is_independent_of_column_count(spark, small_dir):
    claims_df = inputs.read_complete_scoring(spark, small_dir)
    sc = spark.sparkContext
    job_counts = []
    for columns in (CATEGORICALS[:2], CATEGORICALS[:100]):
        sc.setJobGroup(f"vocabulary-{len(columns)}", "")
        Vocabulary.fit(claims_df, columns).encode(claims_df)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"vocabulary-{len(columns)}"))
        )
    assert job_counts[0] == job_counts[1]


def test_vocabulary_indices_match_string_indexer(spark):
    claims_df = spark.createDataFrame([(level,) for level in "ZZBBCCCA"], "cat1 string")
    vocabulary = Vocabulary.fit(claims_df, ["cat1"])
    indexer = StringIndexer(inputCol="cat1", outputCol="number").fit(claims_df)
    assert vocabulary.level_lists(["cat1"])["cat1"] == indexer.labels == list("CBZA")
    scoring_df = spark.createDataFrame([("Q",), (None,), ("Z",)], "cat1 string")
    assert [row.idx_cat1 for row in vocabulary.encode(scoring_df).collect()] == [
        4.0,
        4.0,
        2.0,
    ]
    assert (
        vocabulary.encode(scoring_df.filter("cat1 = 'Z'"), strict=True).first().idx_cat1
        == 2.0
    )
    for sql_literal, reported_level in [("'Q'", '"Q"'), ("NULL", "null")]:
        with pytest.raises(
            Exception, match=f"cat1 has the unknown level {reported_level}"
        ):
            vocabulary.encode(
                scoring_df.filter(f"cat1 <=> {sql_literal}"), strict=True
            ).collect()


def test_column_roles_are_assigned_by_exact_name(spark):
    columns = (
        "id cat1 cat109 cat116 cat1160 catalog_price Cat2 id2 label2 cont1 loss".split()
    )
    prepared = prepare_claims(spark.createDataFrame([[1] * len(columns)], columns))
    assert [slot.feature_name for slot in prepared.features.slots] == (
        "idx_cat1 idx_cat1160 idx_catalog_price Cat2 id2 label2 cont1".split()
    )
    assert dict(prepared.labelled.dtypes)["label"] == "double"


def test_feature_set_supports_high_cardinality_columns(spark, at_scale):
    claims_df = spark.range(3000).selectExpr(
        "id", "IF(id < 1000, 'hot', string(id)) AS cat1"
    )
    rows = (
        FeatureSet.fit(claims_df).assemble(claims_df).select("id", "features").collect()
    )
    assert_same_rows(rows, [(i, [float(max(i - 999, 0))]) for i in range(3000)])


def test_running_totals_match_window_function(spark, at_scale):
    rng = random.Random(4)
    group_keys = ["hot" if i % 3 else f"g{i % 40}" for i in range(900)]
    rows = [(key, rng.random(), rng.randrange(9)) for key in group_keys]
    df = spark.createDataFrame(rows, "name string, value double, n bigint")
    window = Window.partitionBy("name")
    expected_df = df.select(
        "*", F.sum("n").over(window.orderBy("value")), F.sum("n").over(window)
    )
    actual_df = running_totals(df, ["name"], ["value"], ["n"])
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_mitigates_skew_and_preserves_rows(spark, at_scale, hot_key):
    facts_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        f"IF(id % 3 > 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(4000).selectExpr("id AS k", "-id AS found")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["k"])
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "k", "left").collect()
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("found"))
        .collect()
    )
    assert max(n_rows for _, n_rows, _ in partition_counts) < 2000


def test_merge_shuffle_partitions_scale_with_row_count(
    spark, odd_dir, at_scale, monkeypatch
):
    table_names = ("claims_train", "claim_feed", "claim_settlements")
    labelled_df, feed_df, settlements_df = (
        read_table(spark, odd_dir, name) for name in table_names
    )
    labelled_df = labelled_df.select("id", "cat1", "loss")
    feed_df = feed_df.select("id", "cat1", *ledger.MESSAGE_ORDER)
    expected = ledger.apply_settlements(labelled_df, feed_df, settlements_df).collect()
    monkeypatch.setattr(ledger, "CLAIMS_PER_TASK", 5)
    merged_df = ledger.apply_settlements(labelled_df, feed_df, settlements_df)
    shuffle_partitions = set(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(merged_df)))
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert shuffle_partitions == {
        max(df.count() // 5 + 1, parallelism) for df in (labelled_df, feed_df)
    }
    assert_same_rows(merged_df.collect(), expected)


@pytest.fixture
def hot_stream(spark, tmp_path, settings):
    """Return a skewed stream of 6,000 rows read by 24 tasks.

    A third of the keys are 7, a third are null and a third are distinct.
    """
    keys_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "array(id, 7, NULL)[id % 3] AS k"
    )
    keys_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    return spark.readStream.schema("k long").parquet(input_dir)


def collect_stream(stream_df, output_dir):
    """Run the stream to completion and return its rows and its only micro-batch's progress."""
    writer = stream_df.writeStream.trigger(availableNow=True)
    query = writer.start(
        str(output_dir / "rows"), checkpointLocation=str(output_dir / "checkpoint")
    )
    query.awaitTermination()
    return (
        stream_df.sparkSession.read.parquet(str(output_dir / "rows")).collect(),
        query.recentProgress[0],
    )


def test_stream_static_join_mitigates_skew(spark, at_scale, hot_stream, tmp_path):
    joined_df = joins.lookup_join(
        hot_stream, spark.range(6000).selectExpr("id k", "-id found"), ["k"]
    )
    rows, _ = collect_stream(
        joined_df.withColumn("task", spark_partition_id()), tmp_path
    )
    assert len(rows) == 6000 and all(row.found == (row.k and -row.k) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_deduplicate_stream_drops_most_duplicates_before_shuffle(hot_stream, tmp_path):
    rows, progress = collect_stream(deduplicate_stream(hot_stream, "k"), tmp_path)
    assert Counter(row.k for row in rows) == Counter([7, None, *range(0, 6000, 3)])
    assert progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"] < 2 * 24
