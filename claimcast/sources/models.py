"""Save and load models.

Models are stored as plain tables: weights for a linear model or a blend, factors for a tariff,
nodes for trees. A model folder holds versions of that table, so saving replaces the current model
atomically and scoring jobs never read a partially written one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast.errors import ModelError
from claimcast.operators.blend import Blend
from claimcast.operators.linear_model import INTERCEPT, LinearModel
from claimcast.operators.tariff import Tariff
from claimcast.operators.tree_model import TreeModel
from claimcast.sources.tables import read_table
from claimcast.sources.versions import Versions

Model = LinearModel | TreeModel | Blend | Tariff

PARAMETERS = "parameters"
PIPELINE = "pipeline"
SETTINGS = "settings"


def model_from_table(df: DataFrame, name: str | None = None) -> Model:
    """Build a model from its table, filtering by ``name`` if there is a ``model_name`` column."""
    if "model_name" in df.columns:
        if name is None:
            raise ModelError("the table holds named models; say which one to use")
        df = df.filter(col("model_name") == name).drop("model_name")
    if "factor" in df.columns:
        return Tariff(df)
    return TreeModel(df) if "node_no" in df.columns else LinearModel(df)


def save_model(
    model: Model, path: str, **artifacts: DataFrame | Callable[[str], None]
) -> int:
    """Publish ``model`` and any extra artifacts as a new version and return the version number."""
    members = model.members if isinstance(model, Blend) else {}
    member_tables = {
        f"members/{name}": member.table for name, member in members.items()
    }
    store = Versions(model.table.sparkSession, path)
    return store.publish_tables(
        **{PARAMETERS: model.table}, **member_tables, **artifacts
    )


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load the latest model from a ``save_model`` folder, or a model from a Parquet table."""
    store = Versions(spark, path)
    if not (published := store.published()):
        return model_from_table(spark.read.parquet(path), name)
    params_df = store.read(PARAMETERS, published[-1])
    if "member" not in params_df.columns:
        return model_from_table(params_df, name)
    members = {
        member: model_from_table(store.read(f"members/{member}", published[-1]))
        for member, _ in params_df.collect()
        if member != INTERCEPT
    }
    return Blend(params_df, members)


def pipeline_path(spark: SparkSession, path: str) -> str:
    """Return the ``PipelineModel.load`` path of the latest model saved by a training job."""
    store = Versions(spark, path)
    return store.path(store.latest(), PIPELINE)


def load_saved_settings(spark: SparkSession, path: str) -> DataFrame:
    """Load the candidate and selected hyperparameters of the latest model in a folder."""
    return Versions(spark, path).read(SETTINGS)


def load_saved_linear(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the saved linear model from ``data_dir``."""
    return LinearModel(read_table(spark, data_dir, "saved_linear_weights"))


def load_saved_trees(spark: SparkSession, data_dir: str, name: str) -> TreeModel:
    """Load the saved ``forest`` or ``boosted`` tree model from ``data_dir``."""
    return model_from_table(read_table(spark, data_dir, "saved_tree_nodes"), name)


def load_saved_models(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    """Load all three saved models from ``data_dir``, keyed by name."""
    trees = {
        name: load_saved_trees(spark, data_dir, name) for name in ("forest", "boosted")
    }
    return {"linear": load_saved_linear(spark, data_dir), **trees}
