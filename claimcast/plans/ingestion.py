"""Ingest CSV files into claim tables and report data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimcast.operators import claim_files
from claimcast.operators.frames import union_all
from claimcast.sources.files import escape_glob
from claimcast.sources.lines import is_lines_table, list_files, number_lines, read_lines
from claimcast.sources.tables import read_table, table_path
from claimcast.sources.versions import MergedTable, Versions
from claimcast.sources.workspace import new_folder_path, stage

_LINE_KEY = ["file_name", "line_no"]


class LoadedClaims:
    """Append-only labelled, scoring and quarantine tables, loaded incrementally from files.

    Each load commits to all three tables atomically, and every row records its source line.
    A rerun, after a failure or with new files, therefore loads only the unprocessed lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Versions(spark, folder)
        self._files = MergedTable(self._versions, "files")

    def labelled(self) -> DataFrame:
        return self._versions.read_appended("labelled").drop(*_LINE_KEY)

    def scoring(self) -> DataFrame:
        return self._versions.read_appended("scoring").drop(*_LINE_KEY)

    def quarantine(self) -> DataFrame:
        return self._versions.read_appended("quarantine")

    def statuses(self) -> DataFrame:
        """Return ``file_name, line_no, status`` for every processed line."""
        loaded = (
            self._versions.read_appended(name).selectExpr(
                *_LINE_KEY, "'loaded' AS status"
            )
            for name in ("labelled", "scoring")
        )
        return union_all([*loaded, self.quarantine().drop("line_text")])

    def load_folder(self, input_dir: str) -> None:
        """Load files that are new or whose size or timestamp changed, without opening the rest."""
        spark, pending_files = self._versions.spark, list_files(
            self._versions.spark, input_dir
        )
        if self._versions.published():
            pending_files = pending_files.join(
                self._files.read(), ["file_name", "stamp"], "left_anti"
            )
        pending_files = stage(pending_files)
        paths = sorted(
            {escape_glob(path) for (path,) in pending_files.select("path").collect()}
        )
        if paths or not self._versions.published():
            self._load(
                number_lines(spark, paths or input_dir), pending_files.drop("path")
            )

    def load(self, lines: DataFrame) -> None:
        """Load a table of file lines, skipping those already processed."""
        self._load(lines, lines.selectExpr("file_name", "'' AS stamp").distinct())

    def _load(self, lines: DataFrame, files: DataFrame) -> None:
        version = self._versions.next_version()
        file_names = files.select("file_name")
        if (
            version
            and not self._files.read()
            .join(file_names, "file_name", "left_semi")
            .isEmpty()
        ):
            # Header lines have no status, so the anti join always retains them.
            processed = self.statuses().join(file_names, "file_name", "left_semi")
            lines = lines.join(processed, _LINE_KEY, "left_anti")
        self._files.write(version, files)
        validated = claim_files.parse_lines(lines).withColumn(
            "status", claim_files.line_status()
        )
        rejected_text = when(col("status") != "loaded", col("line_text"))
        validated = stage(validated.withColumn("line_text", rejected_text))
        claims = claim_files.as_claims(validated.filter("status = 'loaded'"))
        rejected = validated.filter("status != 'loaded'")
        self._versions.publish_tables(
            quarantine=rejected.select(*_LINE_KEY, "line_text", "status"),
            labelled=claims.filter(claim_files.is_labelled_file()),
            scoring=claims.filter(~claim_files.is_labelled_file()).drop("loss"),
        )


def run_load_job(
    spark: SparkSession, input_path: str, output_path: str
) -> LoadedClaims:
    """Load a folder of CSV files, or a table of their lines, into the tables at ``output_path``."""
    tables = LoadedClaims(spark, output_path)
    if is_lines_table(input_path):
        tables.load(read_lines(spark, input_path))
    else:
        tables.load_folder(input_path)
    return tables


def read_raw_claims(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a CSV folder or a table of file lines as typed claims; invalid fields become null."""
    return claim_files.as_claims(claim_files.parse_lines(read_lines(spark, input_path)))


def load_files_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files and return each line's status: ``loaded`` or its rejection reason."""
    lines_path = table_path(data_dir, "claim_file_lines")
    return run_load_job(
        spark, lines_path, new_folder_path(spark, "loaded-claims")
    ).statuses()


def read_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input line into a typed claim, regardless of its file's column order."""
    parsed = claim_files.parse_lines(read_table(spark, data_dir, "claim_file_lines"))
    return parsed.select(*_LINE_KEY, "id", "cats", "conts", "loss")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column names and types from all of its lines."""
    return claim_files.infer_schemas(read_table(spark, data_dir, "claim_file_lines"))


def validate_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the input files and the declared claim schema."""
    return claim_files.find_schema_problems(
        read_table(spark, data_dir, "claim_file_lines")
    )
