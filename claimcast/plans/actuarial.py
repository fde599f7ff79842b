"""Actuarial jobs: pricing tariffs and month-end claim reserves."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast import schema
from claimcast.operators import reserves
from claimcast.operators.cleaning import clean_labelled
from claimcast.operators.frames import union_all
from claimcast.operators.tariff import fit_tariff
from claimcast.plans import inputs
from claimcast.sources.models import Model, load_model, save_model, load_saved_trees
from claimcast.sources.tables import read_table, create_small_dataframe
from claimcast.sources.versions import Versions
from claimcast.sources.workspace import new_folder_path

TARIFF_SCHEMA = "feature string, level_code string, n_rows bigint, factor double"


def publish_tariff(labelled: DataFrame, model_path: str) -> DataFrame:
    """Fit a tariff, publish it as the current model at ``model_path`` and read its table back."""
    save_model(
        fit_tariff(clean_labelled(schema.validate_labelled(labelled))), model_path
    )
    return load_model(labelled.sparkSession, model_path).table


@inputs.empty_without_training_rows(TARIFF_SCHEMA)
def fit_severity_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model expected claim severity as a base amount and one factor per level or measure."""
    return publish_tariff(
        read_table(spark, data_dir, "claims_train"), new_folder_path(spark, "tariff")
    )


class ReserveLedger:
    """Month-end snapshots of open claims. Rerunning a month's close replaces only that month."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = Versions(spark, folder)

    def _closings(self) -> dict[date, int]:
        """Map each closed month to its version, including months with no open claims."""
        return (
            dict(self._versions.read("closings").collect())
            if self._versions.published()
            else {}
        )

    def close(
        self,
        feed: DataFrame,
        settlements: DataFrame,
        model: Model,
        months: Collection[date] | None = None,
    ) -> None:
        """Close the months of the given dates, defaulting to all months with received messages."""
        dates = reserves.months_with_messages(feed) if months is None else months
        month_starts = sorted({day.replace(day=1) for day in dates})
        version = self._versions.next_version()
        claims = reserves.open_claims(feed, settlements, model, month_starts)
        # Force static overwrite regardless of the session config, to clear any partitions left
        # by an interrupted run.
        claims.write.option("partitionOverwriteMode", "static").parquet(
            self._versions.path(version, "claims"),
            mode="overwrite",
            partitionBy="close_month",
        )
        closings = self._closings() | dict.fromkeys(month_starts, version)
        manifest = create_small_dataframe(
            self._spark, closings.items(), "close_month date, version int"
        )
        self._versions.write(version, "closings", manifest.coalesce(1))
        self._versions.publish(version)

    def read(self) -> DataFrame:
        """Read ``id, reserve, paid_later, close_month`` from each month's latest snapshot."""
        closings = self._closings()
        reader = self._spark.read.schema(reserves.OPEN_CLAIMS_SCHEMA)
        parts = [create_small_dataframe(self._spark, [], reserves.OPEN_CLAIMS_SCHEMA)]
        for version in sorted(set(closings.values())):
            months = [month for month in closings if closings[month] == version]
            claims = reader.parquet(self._versions.path(version, "claims"))
            parts.append(claims.filter(col("close_month").isin(months)))
        return union_all(parts)


def month_end_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved boosted model's month-end reserves for open claims with later payments."""
    input_tables = (
        read_table(spark, data_dir, name)
        for name in ("claim_feed", "claim_settlements")
    )
    ledger = ReserveLedger(spark, new_folder_path(spark, "reserves"))
    ledger.close(*input_tables, load_saved_trees(spark, data_dir, "boosted"))
    return reserves.summarise_reserves(ledger.read())
