"""Streaming results must not depend on batch boundaries, arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimcast import schema
from claimcast.operators import pairing
from claimcast.plans.inputs import prepare_with_labelled_vocabulary
from claimcast.sources import versions
from claimcast.sources.files import glob
from claimcast.sources.models import load_model, load_saved_linear, load_saved_trees
from claimcast.sources.tables import read_csv, read_table, stream_parquet
from claimcast.sources.versions import Versions
from claimcast.sources.workspace import get_shared_folder
from claimcast.streaming import monitoring, monitoring_sql, refit, scoring, scoring_sql
from tests import by_hand, made_up
from tests.comparing import assert_matches_sql, assert_same_rows

N_CHUNKS = 3


class StreamHarness:
    """Feeds randomly ordered rows to a job in chunks and injects failures around its commits."""

    def __init__(self, spark, data_dir: str, work_dir: Path, monkeypatch):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = work_dir
        self._monkeypatch = monkeypatch
        self.arrivals = []
        self.output = str(work_dir / "output")
        monkeypatch.setattr(versions, "MERGE_WIDTH", 2)

    def stream(self, name: str, table_schema: str):
        rows = pq.read_table(f"{self._data_dir}/{name}.parquet")
        order = random.Random(name).sample(range(len(rows)), len(rows))
        input_dir = self._folder / name
        input_dir.mkdir()
        self.arrivals.append(
            lambda i: pq.write_table(
                rows.take(order[i::N_CHUNKS]), input_dir / f"{i}.parquet"
            )
        )
        return stream_parquet(self._spark, str(input_dir), table_schema)

    def play(self, run_job) -> None:
        """Run three batches, restarting the job after each injected failure.

        The second batch fails just before it is published, and the third just after.
        """
        publish = Versions.publish

        def fail_before_publish(*_):
            raise InterruptedError("made-up stop")

        def fail_after_publish(*args):
            publish(*args)
            fail_before_publish()

        for chunk_idx, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            for write_chunk in self.arrivals:
                write_chunk(chunk_idx)
            if failing_publish:
                with self._monkeypatch.context() as patch:
                    patch.setattr(Versions, "publish", failing_publish)
                    with pytest.raises(Exception, match="made-up stop"):
                        run_job()
            run_job()


@pytest.fixture
def deliveries(spark, odd_dir, tmp_path, monkeypatch) -> StreamHarness:
    return StreamHarness(spark, odd_dir, tmp_path, monkeypatch)


@pytest.fixture
def feed(deliveries):
    return deliveries.stream("claim_feed", schema.FEED_SCHEMA)


def test_messages_are_scored_exactly_once(spark, odd_dir, deliveries, feed):
    job = scoring.MessageScoring(spark, deliveries.output)
    model = load_saved_linear(spark, odd_dir)
    deliveries.play(lambda: job.run(feed, model))
    assert_matches_sql(job.results(), scoring_sql.SCORED_MESSAGES, odd_dir)
    for row in job.quarantine().collect():
        assert f'"message_id":{row.message_id},' in row.unscored_claim


def test_watched_files_are_scored_exactly_once(spark, odd_dir, deliveries, tmp_path):
    files = {}
    lines = sorted(
        by_hand.read_rows(odd_dir, "claim_file_lines"), key=lambda row: row["line_no"]
    )
    for row in lines:
        files.setdefault(row["file_name"], []).append(row["line_text"])
    chunks = [dict(sorted(files.items())[i::N_CHUNKS]) for i in range(N_CHUNKS)]
    deliveries.arrivals.append(
        lambda i: made_up.write_input_files(chunks[i], tmp_path / "inbox")
    )
    job = scoring.FileScoring(spark, deliveries.output)
    model = load_saved_trees(spark, odd_dir, "boosted")
    deliveries.play(lambda: job.watch_folder(str(tmp_path / "inbox"), model))
    assert_matches_sql(job.results(), scoring_sql.SCORED_LINES, odd_dir)
    exported_df = read_csv(
        spark, f"{deliveries.output}/v*/predictions", "id bigint, loss double"
    )
    assert_same_rows(
        exported_df.collect(), job.results().select("id", "loss").collect()
    )


def test_lines_are_scored_regardless_of_header_arrival_order(
    spark, odd_dir, deliveries
):
    def list_scratch_dirs() -> set[str]:
        return set(glob(spark, f"{get_shared_folder(spark)}/claimcast/scratch-*"))

    lines_df = deliveries.stream("claim_file_lines", schema.LINES_SCHEMA)
    job = scoring.FileScoring(spark, deliveries.output)
    initial_dirs = list_scratch_dirs()
    model = load_saved_trees(spark, odd_dir, "boosted")
    deliveries.play(lambda: job.score_lines(lines_df, model))
    assert_matches_sql(job.results(), scoring_sql.SCORED_LINES, odd_dir)
    assert list_scratch_dirs() <= initial_dirs


def test_compaction_bounds_read_and_write_amplification():
    class FakeTableStore:
        """In-memory fake for both the version store and its tables; each version adds one row."""

        def __init__(self, rows=()):
            self.rows = list(rows)
            self.stored = {}
            self.most_parts = 0

        def unionByName(self, other):
            return FakeTableStore(self.rows + other.rows)

        def write(self, version, name, table):
            self.stored[version] = table.rows

        def read_appended(self, name, parts):
            self.most_parts = max(self.most_parts, len(parts))
            return FakeTableStore(row for part in parts for row in self.stored[part])

    store = FakeTableStore()
    table = versions.MergedTable(store, "rows")
    for version in range(1000):
        table.write(version, FakeTableStore([version]))
        assert sorted(table.read(version).rows) == list(range(version + 1))
    assert store.most_parts <= 22
    assert sum(map(len, store.stored.values())) <= 4 * 1000


def test_upsert_keeps_latest_message_regardless_of_arrival_order(
    spark, odd_dir, deliveries, feed
):
    job = scoring.CurrentPredictions(spark, deliveries.output)
    claims_df = read_table(spark, odd_dir, "claims_test")
    model = load_saved_trees(spark, odd_dir, "boosted")
    deliveries.play(lambda: job.run(claims_df, feed, model))
    assert_matches_sql(job.results(), scoring_sql.CURRENT_PREDICTIONS, odd_dir)


def test_daily_totals_reflect_corrections(spark, odd_dir, deliveries, feed):
    job = monitoring.DailyPredictedLoss(spark, deliveries.output)
    model = load_saved_linear(spark, odd_dir)
    deliveries.play(lambda: job.run(feed, model))
    assert_matches_sql(job.results(), monitoring_sql.DAILY_TOTALS, odd_dir)
    late_sql = """SELECT DISTINCT message_id FROM claim_feed
              WHERE received_at > reported_at + INTERVAL 2 DAYS"""
    assert_matches_sql(job.late_messages().select("message_id"), late_sql, odd_dir)


def test_pairs_are_counted_once_regardless_of_arrival_order(
    spark, odd_dir, deliveries, feed
):
    job = monitoring.AccuracyMonitor(spark, deliveries.output)
    model = load_saved_linear(spark, odd_dir)
    settlements_df = deliveries.stream("claim_settlements", schema.SETTLEMENT_SCHEMA)
    deliveries.play(lambda: job.run(feed, settlements_df, model))
    assert_matches_sql(job.results(), monitoring_sql.WEEKLY_ERRORS, odd_dir)


def test_skewed_claims_produce_same_sums_without_join(
    spark, odd_dir, at_scale, monkeypatch
):
    monkeypatch.setattr(pairing, "MAX_JOINED_EVENTS", 4)
    result_df = monitoring.stream_accuracy_monitor(spark, odd_dir)
    assert_matches_sql(result_df, monitoring_sql.WEEKLY_ERRORS, odd_dir)


def test_quality_monitor_counts_duplicates_across_batches(
    spark, odd_dir, deliveries, feed
):
    job = monitoring.InputQualityMonitor(spark, deliveries.output)
    vocabulary = prepare_with_labelled_vocabulary(spark, odd_dir).features.vocabulary
    deliveries.play(lambda: job.run(feed, vocabulary))
    assert_matches_sql(job.results(), monitoring_sql.DAILY_INPUT_COUNTS, odd_dir)


def test_refit_saves_a_model_after_every_batch(spark, odd_dir, deliveries):
    job = refit.LinearRefit(spark, deliveries.output)
    stream_df = deliveries.stream("claims_train", schema.LABELLED_SCHEMA)
    deliveries.play(
        lambda: job.run(stream_df, read_table(spark, odd_dir, "claims_test"))
    )
    labelled = by_hand.complete_rows(odd_dir, "claims_train")
    x = by_hand.encode(labelled, by_hand.complete_rows(odd_dir, "claims_test"))
    weights = by_hand.fit_elastic_net(x, by_hand.losses(labelled))
    expected = [
        (*pair, len(labelled))
        for pair in zip(["intercept", *by_hand.FEATURES], weights)
    ]
    assert_same_rows(job.results().collect(), expected, 1e-6)
    assert job.versions.published() == [0, 1, 2]
    intercept_row = (
        load_model(spark, deliveries.output)
        .table.filter("feature = 'intercept'")
        .first()
    )
    assert intercept_row.weight == pytest.approx(weights[0])
