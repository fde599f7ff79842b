"""Smoke tests that each CLI command writes its output. ``test_jobs`` covers training and scoring."""

import pyarrow.parquet as pq
import pytest

from claimcast import cli

LABELLED = "--labelled {data}/claims_train.parquet"
SCORING = "--scoring {data}/claims_test.parquet"
FEED = "--feed {data}/claim_feed.parquet"
SETTLEMENTS = "--settlements {data}/claim_settlements.parquet"
FOREST = "--model {data}/saved_tree_nodes.parquet --model-name forest"

COMMANDS = {
    "load-files --files {data}/claim_file_lines.parquet": "v00000000/quarantine",
    f"merge-settlements {LABELLED} {FEED} {SETTLEMENTS}": "v00000000/claims.parquet",
    f"extend-vocabulary {LABELLED} {SCORING} {FEED}": "v00000001/levels",
    f"publish {FOREST}": "v00000000/parameters",
    f"tariff {LABELLED}": "v00000000/parameters",
    f"close-months {FEED} {SETTLEMENTS} {FOREST} --months 2024-03-31": "v00000000/claims",
    f"stream-messages {FEED} {FOREST}": "v00000000/predictions",
    f"stream-predictions {SCORING} {FEED} {FOREST}": "v00000001/predictions",
    f"stream-totals {FEED} {FOREST}": "v00000000/totals",
    f"stream-accuracy {FEED} {SETTLEMENTS} {FOREST}": "v00000000/weekly_sums",
    f"stream-quality {LABELLED} {FEED}": "v00000000/daily_counts",
    f"stream-refit {LABELLED} {SCORING}": "v00000000/parameters",
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_writes_output_table(spark, odd_dir, tmp_path, command):
    cli.main(
        [
            *(arg.format(data=odd_dir) for arg in command.split()),
            "--output",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / COMMANDS[command]).num_rows


def test_query_command_saves_result(spark, odd_dir, tmp_path):
    output = str(tmp_path / "out")
    cli.main(
        ["query", "plans.training.run_report", "--data", odd_dir, "--save-as", output]
    )
    sections = set(pq.read_table(output)["section"].to_pylist())
    assert sections >= {
        "schemas",
        "counts",
        "settings",
        "training_metrics",
        "validation_metrics",
    }
