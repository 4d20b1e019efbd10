"""Training invariants: metrics in range, saved models reload and score the same."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from linkscope.plans import models as M
from linkscope.plans import training


def test_train_lr_and_reload(spark, data_root):
    import os
    from linkscope.plans import models as M
    from linkscope.plans.training import feature_sides
    from linkscope.functions.lexical import FULL40
    small = os.path.join(data_root, "sf0.001")
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "test-models")
    with feature_sides(spark, small) as (train, test):
        model = M.single_pipeline("lr", FULL40).fit(train)
        M.save_model(model, M.model_path(folder, "lr"))
        again = M.load_model(spark, folder, "lr")
        a = M.scores(model.transform(test)).select("_c0", "prediction", "s")
        b = M.scores(again.transform(test)).select("_c0", F.col("prediction").alias("p2"), F.col("s").alias("s2"))
        joined = a.join(b, "_c0")
        assert joined.where((F.col("prediction") != F.col("p2")) | (F.col("s") != F.col("s2"))).count() == 0
        r = M.evaluate(model, test, "lr")[0]
        assert all(0.0 <= r[c] <= 1.0 for c in ("accuracy", "precision", "recall", "f1", "auc"))
    with pytest.raises(ValueError):
        M.load_model(spark, folder, "xgboost")
    with pytest.raises(FileNotFoundError):
        M.load_model(spark, folder, "rf")


def test_grid_coercion(spark):
    from linkscope.plans import models as M
    grid = M.typed_grid("lr", [("standardization", [" true", "False"]), ("maxIter", ["5", "5.0", "2e1"])])
    assert grid == {"standardization": [True, False], "maxIter": [5, 20]}
    with pytest.raises(ValueError):
        M.typed_grid("lr", [("numTrees", ["5"])])
    with pytest.raises(ValueError):
        M.typed_grid("rf", [("maxDepth", ["5"]), ("maxDepth", ["6"])])


def test_preset_grid_sample_is_seeded(spark):
    from linkscope.plans import models as M
    assert M.n_candidates(M.PRESET_GRIDS["rf"]) == 1296
    assert M.n_candidates(M.PRESET_GRIDS["lr"]) == 216
    a = M.param_maps("rf", M.PRESET_GRIDS["rf"], max_candidates=4)
    b = M.param_maps("rf", M.PRESET_GRIDS["rf"], max_candidates=4)
    assert len(a) == 4 and [M.params_text(m) for m in a] == [M.params_text(m) for m in b]


def test_fitted_models_serve_as_bases_of_a_stack(spark, monkeypatch):
    rows = [(i, float(i % 7), float(i % 5), int(i % 7 > 3)) for i in range(80)]
    train = spark.createDataFrame(rows, "_c0 bigint, a double, b double, label int").coalesce(1).cache()
    fits, fit = [], GBTClassifier._fit
    monkeypatch.setattr(GBTClassifier, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    fitted = {"gbt": M.single_pipeline("gbt", ["a", "b"]).fit(train)}
    reused = training.fit_stack(train, ["gbt"], slots=["a", "b"], fitted=fitted)
    assert len(fits) == 1
    whole = training.fit_stack(train, ["gbt"], slots=["a", "b"])
    one, other = (training.score_stack(m, train).select("_c0", "base_predictions", "prediction").collect() for m in (reused, whole))
    assert sorted(one) == sorted(other)
