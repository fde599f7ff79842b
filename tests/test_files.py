"""Tests for CSV reading and writing, and for file ingestion."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, lit, pmod

from claimcast.functions.csv_fields import split_fields
from claimcast.operators.cleaning import drop_incomplete
from claimcast.plans import ingestion
from claimcast.plans.scoring import run_scoring_job
from claimcast.schema import CATEGORICALS, MEASURES
from claimcast.sources.lines import number_lines, read_lines
from claimcast.sources.tables import LOSSLESS_CSV, read_csv, read_input, write_csv
from claimcast.sources.versions import Versions
from tests import made_up
from tests.comparing import assert_same_rows


@pytest.fixture
def files() -> dict[str, list[str]]:
    return made_up.make_input_files(random.Random(1))


def parse_csv_fields(spark, lines: list[str]) -> list[list[str]]:
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [fields for (fields,) in df.selectExpr(split_fields("line")).collect()]


def test_split_fields_parses_standard_csv_writer_output(spark):
    rng = random.Random(2)
    values = ["".join(rng.choices('a ,"é', k=rng.randrange(5))) for _ in range(2000)]
    rows = [values[i : i + 4] for i in range(0, len(values), 4)]
    rows.append(["x," * 50_000, '"' * 5_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert parse_csv_fields(spark, buffer.getvalue().splitlines()) == rows


def test_split_fields_treats_malformed_quotes_as_literals(spark):
    lines = ['a"b,c', '"open,c', '"a"b,c', 'a""b,"c""d"']
    assert parse_csv_fields(spark, lines) == [
        ['a"b', "c"],
        ['"open', "c"],
        ['"a"b', "c"],
        ['a""b', 'c"d'],
    ]


def test_read_csv_infers_schema_and_handles_missing_values(spark, tmp_path):
    # Covers an empty field, a NaN, a quoted empty field, the literal NA and a truncated row.
    lines = ["1,01,0.5,1", "2,,0.5,2", "3,1,NaN,3", '4,"",1.0,4', "5,1,2.0,NA", "6,2"]
    made_up.write_input_files({"claims.csv": ["id,cat1,b,c", *lines]}, tmp_path)
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "int"),
        ("cat1", "string"),
        ("b", "double"),
        ("c", "string"),
    ]
    assert [row[:2] for row in drop_incomplete(df).collect()] == [(1, "01"), (5, "1")]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("id,cat1,cat2\n1,A,B\n")
    (tmp_path / "second.csv").write_text("id,cat2,cat1\n2,B,A\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path)).collect()


def test_lossless_csv_round_trip_preserves_claims(spark, odd_dir, tmp_path):
    edge_cases = lit(["", "a\nb", "a\r\nb", "\r", '"\n"', None])[
        pmod("id", lit(6)).cast("int")
    ]
    claims_df = read_input(spark, f"{odd_dir}/claims_train.parquet").withColumn(
        "cat3", edge_cases
    )
    write_csv(claims_df, f"{tmp_path}/out", csv_format=LOSSLESS_CSV)
    assert_same_rows(
        read_input(spark, f"{tmp_path}/out", LOSSLESS_CSV).collect(),
        claims_df.collect(),
        0,
    )


@pytest.mark.parametrize("n_claims", [0, 2])
def test_scoring_job_handles_all_null_numeric_column(
    spark, odd_dir, tmp_path, n_claims
):
    claims = [
        made_up.make_claim(random.Random(i), i, 0) | {"cont4": None}
        for i in range(n_claims)
    ]
    rows = [
        ["id", *CATEGORICALS, *MEASURES, "loss"],
        *(claim.values() for claim in claims),
    ]
    made_up.write_input_files(
        {"test.csv": list(map(made_up.csv_line, rows))}, tmp_path / "in"
    )
    paths = f"{odd_dir}/saved_tree_nodes.parquet", f"{tmp_path}/in", f"{tmp_path}/out"
    scored_df = run_scoring_job(spark, *paths, model_name="boosted")
    assert_same_rows(scored_df.collect(), [(i, "cont4", None) for i in range(n_claims)])


def test_multiline_csv_limits_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimcast.sources.tables.MAX_ROWS_PER_UNSPLITTABLE_FILE", 10)
    claims_df = spark.range(35, numPartitions=1).withColumn("cat1", lit("A\nB"))
    for single_file, n_files in [(False, 4), (True, 1)]:
        output_dir = tmp_path / str(n_files)
        write_csv(claims_df, str(output_dir), single_file, LOSSLESS_CSV)
        assert len(list(output_dir.glob("*.csv"))) == n_files
        reloaded_df = read_csv(spark, str(output_dir), csv_format=LOSSLESS_CSV)
        assert_same_rows(reloaded_df.collect(), claims_df.collect())


def test_read_input_supports_catalog_tables(spark):
    spark.range(3).createOrReplaceTempView("three_ids")
    assert read_input(spark, "table:three_ids").count() == 3


def test_read_lines_numbers_lines_across_file_splits(spark, files, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 9_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    made_up.write_input_files(files, tmp_path)
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).collect(), expected)


def test_read_lines_rejects_duplicate_file_names_across_directories(spark, tmp_path):
    for subdir in ("monday", "tuesday"):
        made_up.write_input_files({"train.csv": ["id", "1"]}, tmp_path / subdir)
    with pytest.raises(ValueError, match="train.csv"):
        read_lines(spark, f"{tmp_path}/*day")


def test_read_raw_claims_maps_columns_by_header(spark, tmp_path):
    files = {"a.csv": ["loss,cat2,id", '7,"x,y",3'], "b.csv": ["id,cont1", "4,oops"]}
    made_up.write_input_files(files, tmp_path)
    claims_df = ingestion.read_raw_claims(spark, str(tmp_path))
    assert claims_df.columns == [
        "file_name",
        "line_no",
        "id",
        *CATEGORICALS,
        *MEASURES,
        "loss",
    ]
    actual = claims_df.select("id", "cat2", "cont1", "loss").collect()
    assert_same_rows(actual, [(3, "x,y", None, 7.0), (4, None, None, None)])


def test_load_job_ingests_each_line_exactly_once(spark, files, tmp_path, monkeypatch):
    def run_load():
        return ingestion.run_load_job(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    def fail_publish(*_):
        raise InterruptedError

    made_up.write_input_files(
        {"train_plain.csv": files["train_plain.csv"][:40]}, tmp_path / "in"
    )
    assert run_load().statuses().count() == 39
    made_up.write_input_files(files, tmp_path / "in")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", fail_publish)
        run_load()
    run_load()
    tables = run_load()

    expected_keys = [
        (name, line_no)
        for name in files
        for line_no, text in enumerate(files[name][1:], 2)
        if text
    ]
    assert_same_rows(tables.statuses().drop("status").collect(), expected_keys)
    loaded_df = tables.statuses().filter("status = 'loaded'")
    is_labelled = col("file_name").startswith("train")
    assert tables.labelled().columns == ["id", *CATEGORICALS, *MEASURES, "loss"]
    assert (
        drop_incomplete(tables.labelled()).count()
        == loaded_df.filter(is_labelled).count()
        > 50
    )
    assert (
        drop_incomplete(tables.scoring()).count()
        == loaded_df.filter(~is_labelled).count()
        > 50
    )
    for row in tables.quarantine().collect():
        assert row.line_text == files[row.file_name][row.line_no - 1]


def test_load_job_reads_only_new_files(spark, tmp_path, monkeypatch):
    files_read = []

    def spy_number_lines(spark, paths):
        files_read.append([path.rpartition("/")[2] for path in paths])
        return number_lines(spark, paths)

    monkeypatch.setattr(ingestion, "number_lines", spy_number_lines)
    for file_names in (["a.csv", "b.csv"], [], ["c.csv"]):
        made_up.write_input_files(
            dict.fromkeys(file_names, ["id", "1"]), tmp_path / "in"
        )
        tables = ingestion.run_load_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert files_read == [["a.csv", "b.csv"], ["c.csv"]]
    assert tables.statuses().count() == 3
