"""Tests that packed features match assembled feature vectors on wide synthetic claims."""

import numpy as np
import pyarrow as pa
import pytest

from claimcast.functions.arrays import to_matrix
from claimcast.operators import tree_fitting
from claimcast.operators.features import FeatureSet
from claimcast.operators.packed_features import FeatureReader


@pytest.mark.parametrize("max_inline_levels", [256, 20], ids=["inlined", "joined"])
def test_fit_trees_packs_features_losslessly(spark, monkeypatch, max_inline_levels):
    monkeypatch.setattr(
        "claimcast.operators.levels.MAX_INLINE_LEVELS", max_inline_levels
    )
    monkeypatch.setattr(tree_fitting, "fit_rows", lambda df, *_: df)
    rng = np.random.default_rng(5)
    columns = {"id": np.arange(200), "cont1": np.arange(200) / -7}
    for i, n_levels in enumerate([1, 2, 3, 4, 8, 16] * 5 + [29], start=1):
        known_levels = rng.integers(0, n_levels, 198).astype(str).tolist()
        columns[f"cat{i}"] = [*known_levels, "unseen", None]
    columns |= {"cont2": rng.normal(0, 1e200, 200), "label": rng.random(200)}
    claims_df = spark.createDataFrame(pa.table(columns))
    features = FeatureSet.fit(claims_df.filter("id < 198").drop("label"))

    def collect_sorted(df, column):
        return df.toArrow().sort_by("id")[column].combine_chunks()

    packed_df = tree_fitting.fit_trees(claims_df, features, tree_fitting.Forest())
    reader = FeatureReader(packed_df, features)
    packed = collect_sorted(packed_df, reader.column)
    expected = collect_sorted(features.assemble(claims_df), "features")
    assert (len(packed[0]), len(expected[0])) == (4, 33)
    assert np.array_equal(reader.matrix(packed), to_matrix(expected))
    assert reader.assembled(packed_df).columns == ["id", "features", "label"]
    assert (
        collect_sorted(reader.assembled(packed_df), "features").to_pylist()
        == expected.to_pylist()
    )
