"""Classifiers, stacks, tuning and model storage on Spark ML.

A trained model is always one ``PipelineModel``: feature columns are
assembled inside it, and a stack carries its bases, their slot order and the
meta model, so scoring is one ``transform`` with no joins. DNS features are
not part of the model; they are joined from stored answers before scoring.
"""

from __future__ import annotations

import math
import os
import random
import re
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import metrics
from linkscope.workspace import latest_version, mark_complete, new_version, path_exists

SEED = 42
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z"
MODEL_NAMES = ("rf", "gbt", "lr")
#: Rows that each task of a fit gets, where a table has so many.
ROWS_PER_TASK = 50_000
FEATURES = "features"


def classifier(name: str, features_col: str = FEATURES, weight_col: str | None = None,
               prefix: str | None = None):
    """A classifier with the project's default settings.

    rf: 20 trees of depth 5, Gini, 32 bins. gbt: 20 rounds of depth 5, step
    0.1, logistic loss. lr: at most 100 iterations, no penalty, standardized
    features, threshold 0.5. All are seeded. With ``prefix`` the output
    columns are ``<prefix>_prediction``, ``_raw`` and ``_probability``, so
    several models can score one table side by side.
    """
    if name == "rf":
        est = RandomForestClassifier(numTrees=20, maxDepth=5, impurity="gini", maxBins=32,
                                     minInstancesPerNode=1, subsamplingRate=1.0, seed=SEED)
    elif name == "gbt":
        est = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, lossType="logistic", maxBins=32, seed=SEED)
    elif name == "lr":
        est = LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                                 standardization=True, threshold=0.5)
    else:
        raise ValueError(f"unknown model name {name!r}; expected one of {MODEL_NAMES}")
    est.setFeaturesCol(features_col).setLabelCol("label")
    if weight_col:
        est.setWeightCol(weight_col)
    if prefix:
        est.setPredictionCol(f"{prefix}_prediction").setRawPredictionCol(f"{prefix}_raw")
        est.setProbabilityCol(f"{prefix}_probability")
    return est


def for_fits(kept: DataFrame) -> DataFrame:
    """A persisted table in no more tasks than its rows need.

    Fits read their table hundreds of times. On small tables starting and merging many tasks
    takes most of that time. The count fills the persisted table with all its own tasks first.
    """
    return kept.coalesce(max(1, math.ceil(kept.count() / ROWS_PER_TASK)))


def assembler(slots: list[str], out: str = FEATURES) -> VectorAssembler:
    """Packs feature columns into a vector in slot order; names go in its metadata."""
    return VectorAssembler(inputCols=list(slots), outputCol=out, handleInvalid="error")


def single_pipeline(name: str, slots: list[str], weight_col: str | None = None) -> Pipeline:
    return Pipeline(stages=[assembler(slots), classifier(name, weight_col=weight_col)])


def stack_pipeline(bases: list[str], meta: str, slots: list[str], weight_col: str | None = None) -> Pipeline:
    """Bases, then a meta model on their 0/1 predictions followed by the features.

    The meta model is fitted on the bases' predictions for the very rows
    they were trained on; that in-sample leakage is intended.
    """
    stages = [assembler(slots)]
    stages += [classifier(b, prefix=f"base{i}_{b}") for i, b in enumerate(bases)]
    meta_in = [f"base{i}_{b}_prediction" for i, b in enumerate(bases)] + [FEATURES]
    stages.append(VectorAssembler(inputCols=meta_in, outputCol="meta_features"))
    stages.append(classifier(meta, features_col="meta_features", weight_col=weight_col))
    return Pipeline(stages=stages)


def stack_from_fitted(fitted: dict[str, PipelineModel], order: list[str], train: DataFrame,
                      slots: list[str], weight_col: str | None = None, meta: str = "lr") -> PipelineModel:
    """Stacks already fitted single-model pipelines (used as they are) under a meta model."""
    stages = [assembler(slots)]
    for i, name in enumerate(order):
        model = fitted[name].stages[-1].copy()
        model.setFeaturesCol(FEATURES)
        p = f"base{i}_{name}"
        model.setPredictionCol(f"{p}_prediction").setRawPredictionCol(f"{p}_raw")
        if hasattr(model, "setProbabilityCol"):
            model.setProbabilityCol(f"{p}_probability")
        stages.append(model)
    meta_in = [f"base{i}_{b}_prediction" for i, b in enumerate(order)] + [FEATURES]
    stages.append(VectorAssembler(inputCols=meta_in, outputCol="meta_features"))
    head = PipelineModel(stages=stages)
    meta_model = classifier(meta, features_col="meta_features", weight_col=weight_col).fit(head.transform(train))
    return PipelineModel(stages=stages + [meta_model])


def base_prediction_cols(model: PipelineModel) -> list[str]:
    """Prediction columns of a stack's bases, in slot order."""
    stages = model.stages
    return [s.getPredictionCol() for s in stages[1:-2]]


def scores(scored: DataFrame) -> DataFrame:
    """Adds ``s`` = P(phishing) from the probability vector."""
    return scored.withColumn("s", F.get(vector_to_array(F.col("probability")), 1))


def evaluate(model: PipelineModel, test: DataFrame, name: str) -> list:
    """Holdout metrics rows of one model (accuracy, precision, recall, f1, auc).

    The scored projection (label, prediction, score) is kept in memory while
    the metrics read it, so the model is applied to the test side once.
    """
    scored = (scores(model.transform(test)).select(F.lit(name).alias("model_name"), "label", "prediction", "s")
              .persist())
    try:
        return metrics.metrics_table(scored).collect()
    finally:
        scored.unpersist()


def save_model(model: PipelineModel, path: str, report: DataFrame | None = None) -> str:
    """Writes the model as a new version under ``path``, with a table that reports on it if given.

    The version counts only once it is marked complete, so a failed save leaves the
    model that was there before in use.
    """
    version = new_version(path)
    model.save(version)
    if report is not None:
        report.write.parquet(os.path.join(version, "report"))
    # Not the active session: that one is unknown in threads that fit side by side.
    mark_complete(SparkSession.builder.getOrCreate(), version)
    return path


def saved_report(spark: SparkSession, path: str) -> DataFrame | None:
    """The table saved with the model now in use at ``path``; None without a model or a table."""
    version = latest_version(spark, path)
    report = os.path.join(version, "report") if version else None
    return spark.read.parquet(report) if report and path_exists(spark, report) else None


def model_path(models_dir: str, name: str) -> str:
    return os.path.join(models_dir, name)


def load_model(spark: SparkSession, models_dir: str, name: str, known: tuple[str, ...] | None = None) -> PipelineModel:
    """Loads a model saved under ``models_dir`` by name; unknown or missing is an error."""
    allowed = known if known is not None else MODEL_NAMES
    if name not in allowed:
        raise ValueError(f"unknown model name {name!r}; expected one of {allowed}")
    path = model_path(models_dir, name)
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(version)


# ---- search grids -------------------------------------------------------

def estimator_params(name: str) -> dict[str, Param]:
    """The parameters a model type accepts, by name, from the Spark ML class itself."""
    est = classifier(name)
    return {p.name: p for p in est.params}


def param_kind(p: Param) -> str:
    conv = p.typeConverter
    if conv is TypeConverters.toInt:
        return "int"
    if conv is TypeConverters.toFloat:
        return "float"
    if conv is TypeConverters.toBoolean:
        return "bool"
    if conv is TypeConverters.toString:
        return "str"
    return "other"


def convert_value(kind: str, text: str):
    """Typed value of one grid entry, or raise ValueError."""
    t = text.strip()
    if kind in ("int", "float") and not re.match(_NUMBER, t):
        raise ValueError(f"not a number: {text!r}")
    if kind == "int":
        v = float(t)
        if not math.isfinite(v) or v != int(v):
            raise ValueError(f"not an integer: {text!r}")
        return int(v)
    if kind == "float":
        v = float(t)
        if not math.isfinite(v):
            raise ValueError(f"not a finite number: {text!r}")
        return v
    if kind == "bool":
        if t.lower() in ("true", "false"):
            return t.lower() == "true"
        raise ValueError(f"not a boolean: {text!r}")
    if kind == "str":
        return t
    raise ValueError("parameter cannot be searched")


def typed_grid(name: str, user_params: list[tuple[str, list[str]]] | None) -> dict[str, list]:
    """Distinct typed values per parameter; raises ValueError on any bad entry."""
    params = estimator_params(name)
    out: dict[str, list] = {}
    for pname, values in user_params or []:
        if pname not in params:
            raise ValueError(f"unknown parameter {pname!r} for {name}")
        if pname in out:
            raise ValueError(f"parameter {pname!r} repeated")
        if not values:
            raise ValueError(f"no values for {pname!r}")
        kind = param_kind(params[pname])
        typed = []
        for v in values:
            if v is None:
                raise ValueError(f"NULL value for {pname!r}")
            c = convert_value(kind, v)
            if c not in typed:
                typed.append(c)
        out[pname] = typed
    return out


def param_maps(name: str, grid: dict[str, list], target=None, max_candidates: int | None = None,
               seed: int = SEED) -> list[dict]:
    """Cartesian product of a typed grid as ParamMaps (one empty map for an empty grid).

    With ``max_candidates`` a seeded sample of that many candidates is kept,
    in grid order.
    """
    est = target if target is not None else classifier(name)
    builder = ParamGridBuilder()
    for pname, values in grid.items():
        builder.addGrid(est.getParam(pname), values)
    maps = builder.build()
    if max_candidates is not None and len(maps) > max_candidates:
        keep = sorted(random.Random(seed).sample(range(len(maps)), max_candidates))
        maps = [maps[i] for i in keep]
    return maps


# Preset search spaces per model type.
PRESET_GRIDS = {
    "rf": {"numTrees": [50, 100, 150, 200], "maxDepth": [5, 10, 20, 30], "maxBins": [32, 64, 128],
           "minInstancesPerNode": [1, 2, 4], "subsamplingRate": [0.5, 0.7, 1.0],
           "featureSubsetStrategy": ["auto", "sqrt", "log2"]},
    "gbt": {"maxIter": [10, 20, 30, 50], "maxDepth": [3, 5, 7, 10], "maxBins": [32, 64, 128],
            "minInstancesPerNode": [1, 2, 4], "stepSize": [0.01, 0.1, 0.2],
            "subsamplingRate": [0.5, 0.7, 1.0]},
    "lr": {"regParam": [0.01, 0.1, 1.0, 10.0], "elasticNetParam": [0.0, 0.5, 1.0], "maxIter": [10, 50, 100],
           "fitIntercept": [True, False], "tol": [1e-6, 1e-4, 1e-2]},
}


def n_candidates(grid: dict[str, list]) -> int:
    return math.prod(len(v) for v in grid.values()) if grid else 1


def fit_key(est, candidate: dict, width: int) -> tuple:
    """What decides the model of a candidate on ``width`` features: equal keys, equal models.

    Forests name the size of their feature subsets by rule; different rules can mean the same number.
    """
    values = {p.name: v for p, v in candidate.items()}
    rule = str(values.get("featureSubsetStrategy", "")).lower()
    if isinstance(est, RandomForestClassifier) and values.get("numTrees", est.getNumTrees()) > 1:
        sizes = {"auto": math.sqrt(width), "sqrt": math.sqrt(width), "log2": math.log2(width)}
        if rule in sizes:
            values["featureSubsetStrategy"] = max(1, math.ceil(sizes[rule]))
    return tuple(sorted((name, repr(v)) for name, v in values.items()))


def tune(name: str, train: DataFrame, slots: list[str], grid: dict[str, list], method: str = "cv",
         max_candidates: int | None = None, parallelism: int = 8):
    """Searches a grid by 3-fold cross-validation (``cv``) or one 80/20 holdout.

    Folds are made of a hash of the URL, so copies of a URL never stand on both sides.
    Candidates are scored by the exact ROC AUC of P(phishing). Vectors are assembled once,
    up to ``parallelism`` fits run at a time, and candidates that mean the same model share theirs. Returns the best candidate fitted on all
    of ``train``, the list of candidate maps and their mean scores.
    """
    if method not in ("cv", "holdout"):
        raise ValueError(f"unknown search method {method!r}")
    est = classifier(name)
    maps = param_maps(name, grid, est, max_candidates)
    parts, held = (3, [0, 1, 2]) if method == "cv" else (5, [0])
    fold = F.pmod(F.xxhash64(F.coalesce("url", F.lit("")), F.lit(SEED)), F.lit(parts))
    packed = assembler(slots)
    vectors = packed.transform(train).select("label", FEATURES, fold.alias("fold")).persist()
    # numBins=0: the curve goes through every distinct score.
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)

    def auc(task: tuple[int, int]) -> float:
        candidate, k = task
        model = est.fit(vectors.where(F.col("fold") != k), maps[candidate])
        return evaluator.evaluate(model.transform(vectors.where(F.col("fold") == k)))

    try:
        keys = [fit_key(est, m, len(slots)) for m in maps]
        tasks = [(keys.index(key), k) for key in dict.fromkeys(keys) for k in held]
        with ThreadPool(min(parallelism, len(tasks))) as pool:
            found = dict(zip(tasks, pool.map(auc, tasks, chunksize=1)))
        scores_ = [sum(found[keys.index(key), k] for k in held) / len(held) for key in keys]
        best = est.fit(vectors, maps[best_index(scores_)])
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[packed, best]), maps, scores_


def params_text(pmap: dict) -> dict[str, str]:
    """Parameter name to value text of one candidate."""
    out = {}
    for p, v in pmap.items():
        out[p.name] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


def best_index(scores_: list[float]) -> int:
    """Index of the largest score, ties to the first in grid order."""
    best = 0
    for i, s in enumerate(scores_):
        if s > scores_[best]:
            best = i
    return best
