"""Training, comparison, stacking and tuning queries over the labelled feed.

Every query featurizes the feed once, keeps labels 0 and 1, splits 80/20 by
URL hash (seed 42) and persists both sides while several models fit on
them. Only fitted models and one-row-per-model metric tables reach the
driver.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.labels import is_binary
from linkscope.functions.lexical import FULL40, LEXICAL35
from linkscope.operators import metrics
from linkscope.operators.featurize import featurize
from linkscope.operators.sampling import class_weights, downsample, split
from linkscope.plans import models as M
from linkscope.plans.features import feature_table
from linkscope.sources import tables
from linkscope.workspace import checkpoint_dir, scratch_path

METRIC_COLS = ["accuracy", "precision", "recall", "f1", "auc"]


def labelled_features(spark: SparkSession, data_dir: str, slots: str = "full40") -> DataFrame:
    return feature_table(spark, data_dir, slots).where(is_binary(F.col("label")))


@contextmanager
def persisted(*dfs: DataFrame):
    """Keeps DataFrames materialized (memory, spilling to disk) for a block."""
    for df in dfs:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield dfs
    finally:
        for df in dfs:
            df.unpersist()


@contextmanager
def feature_sides(spark: SparkSession, data_dir: str, slots: str = "full40"):
    """Train and test sides of the labelled feature table, for a block.

    The table is featurized once and kept (memory, spilling to disk); both
    sides are filters over it, so fits and evaluations never featurize again.
    """
    # Iterative fits read the table many times: even its partitions out by size once.
    table = labelled_features(spark, data_dir, slots).hint("rebalance")
    with persisted(table):
        yield split(M.for_fits(table))


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def metric_row(model, test: DataFrame, name: str) -> tuple:
    r = M.evaluate(model, test, name)[0]
    return tuple(float(r[c]) if r[c] is not None else None for c in METRIC_COLS)


_TRAIN_SCHEMA = ("model_name string, n_train bigint, n_test bigint, accuracy double, "
                 "precision double, recall double, f1 double, auc double")


def fit_compare(spark: SparkSession, train: DataFrame, test: DataFrame, names: list[str],
                slots: list[str], weight_col: str | None = None, save_dir: str | None = None) -> DataFrame:
    """Fits each named model on ``train`` and reports its metrics on ``test``."""
    n_train, n_test = train.count(), test.count()
    out = []
    for name in names:
        model = M.single_pipeline(name, slots, weight_col).fit(train)
        if save_dir:
            M.save_model(model, M.model_path(save_dir, name))
        out.append((name, n_train, n_test, *metric_row(model, test, name)))
    return _rows(spark, out, _TRAIN_SCHEMA)


def _train_models(spark: SparkSession, data_dir: str, names: list[str], weighted: bool = False,
                  balance: str | None = None) -> DataFrame:
    with feature_sides(spark, data_dir) as (train, test):
        weight_col = None
        if weighted:
            train, weight_col = class_weights(train), "class_weight"
        if balance == "downsample":
            train = downsample(train)
        elif balance == "smote":
            from linkscope.operators.smote import balance_features
            checkpoint_dir(spark)
            train = balance_features(train, FULL40).checkpoint()
        with persisted(train):
            return fit_compare(spark, train, test, names, FULL40, weight_col,
                               save_dir=scratch_path(spark, "models"))


def train_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest, 20 trees of depth 5, evaluated on the held-out side."""
    return _train_models(spark, data_dir, ["rf"])


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, 20 rounds of depth 5 with step 0.1."""
    return _train_models(spark, data_dir, ["gbt"])


def train_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized logistic regression, at most 100 iterations."""
    return _train_models(spark, data_dir, ["lr"])


def train_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models with class weights computed from the training side."""
    return _train_models(spark, data_dir, list(M.MODEL_NAMES), weighted=True)


def train_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models on a training side balanced by downsampling."""
    return _train_models(spark, data_dir, list(M.MODEL_NAMES), balance="downsample")


def train_smote_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models on a training side balanced by synthetic oversampling."""
    return _train_models(spark, data_dir, list(M.MODEL_NAMES), balance="smote")


_METRICS_SCHEMA = "model_name string, accuracy double, precision double, recall double, f1 double, auc double"


def dns_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models with and without the five DNS features."""
    out = []
    with feature_sides(spark, data_dir) as (train, test):
        for set_name, slots in (("full40", FULL40), ("lexical35", LEXICAL35)):
            for name in M.MODEL_NAMES:
                model = M.single_pipeline(name, slots).fit(train)
                out.append((set_name, name, *metric_row(model, test, name)))
    return _rows(spark, out, "feature_set string, " + _METRICS_SCHEMA)


def retrain_and_promote(spark: SparkSession, models_dir: str, name: str, current: DataFrame, added: DataFrame,
                        slots: list[str] = FULL40) -> DataFrame:
    """Refits the saved model ``name`` with ``added`` rows and saves the new one if it does better.

    Both models are judged by ROC AUC on the held-out URLs of ``current`` and ``added``
    together. The saved model stays in use on a tie, and when the run fails.
    """
    saved = M.load_model(spark, models_dir, name)
    (old_train, old_test), (new_train, new_test) = split(current), split(added)
    train, test = old_train.unionByName(new_train), old_test.unionByName(new_test)
    retrained = M.single_pipeline(name, slots).fit(train)
    n_test = test.count()
    found = [("current", old_train.count(), n_test, *metric_row(saved, test, name)),
             ("retrained", train.count(), n_test, *metric_row(retrained, test, name))]
    better = (found[1][-1] or 0.0) > (found[0][-1] or 0.0)
    if better:
        M.save_model(retrained, M.model_path(models_dir, name))
    return _rows(spark, [(*found[0], not better), (*found[1], better)],
                 _TRAIN_SCHEMA.replace("model_name", "candidate") + ", in_use boolean")


def retrain_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves a random forest on the feed, then retrains it with the next export and keeps the better one."""
    models_dir = scratch_path(spark, "models")
    batch = tables.labelled_rows(tables.read_raw_feed(spark, tables.table_path(data_dir, "feed_batch")))
    added = featurize(batch, tables.dns_answers(spark, data_dir), "full40", keep=["_c0", "url", "label"])
    feed = labelled_features(spark, data_dir).hint("rebalance")
    with persisted(feed, added.where(is_binary(F.col("label"))).hint("rebalance")) as (current, new):
        M.save_model(M.single_pipeline("rf", FULL40).fit(split(current)[0]), M.model_path(models_dir, "rf"))
        return retrain_and_promote(spark, models_dir, "rf", current, new)


def fit_stack(train: DataFrame, bases: list[str], meta: str = "lr", slots: list[str] = FULL40,
              weight_col: str | None = None, fitted: dict | None = None):
    """The stack of ``bases`` under ``meta``; models already ``fitted`` on ``train``, by name, serve as its bases."""
    if fitted is not None:
        return M.stack_from_fitted(fitted, bases, train, slots, weight_col, meta)
    return M.stack_pipeline(bases, meta, slots, weight_col).fit(train)


def score_stack(model, rows: DataFrame) -> DataFrame:
    """Base predictions (slot order), the stack's class and P(phishing) per row."""
    base_cols = M.base_prediction_cols(model)
    scored = M.scores(model.transform(rows))
    return scored.withColumn("base_predictions", F.array(*[F.col(c).cast("int") for c in base_cols]))


def stack_train(spark: SparkSession, data_dir: str, bases: list[str] | None = None, meta: str = "lr") -> DataFrame:
    """Bases and their stack, compared on the held-out side."""
    order = bases if bases is not None else ["rf", "gbt", "lr"]
    out = []
    with feature_sides(spark, data_dir) as (train, test):
        model = fit_stack(train, order, meta)
        M.save_model(model, M.model_path(scratch_path(spark, "models"), "stack"))
        scored = score_stack(model, test).persist()
        tables = []
        for i, b in enumerate(order):
            p = f"base{i}_{b}"
            tables.append(scored.select(
                F.lit(b).alias("model_name"), "label", F.col(f"{p}_prediction").alias("prediction"),
                F.get(vector_to_array_col(f"{p}_probability"), 1).alias("s")))
        tables.append(scored.select(F.lit("stack").alias("model_name"), "label", "prediction", "s"))
        union = tables[0]
        for t in tables[1:]:
            union = union.unionByName(t)
        for r in metrics.metrics_table(union).collect():
            out.append((r["model_name"], *[float(r[c]) for c in METRIC_COLS]))
        scored.unpersist()
    return _rows(spark, out, _METRICS_SCHEMA)


def vector_to_array_col(name: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(name))


def stack_prefit(spark: SparkSession, data_dir: str, weighted: bool = False) -> DataFrame:
    """Stacks fitted rf, lr and gbt models (in that order) under a logistic regression."""
    with feature_sides(spark, data_dir) as (train, test):
        weight_col = None
        if weighted:
            train, weight_col = class_weights(train), "class_weight"
        fitted = {n: M.single_pipeline(n, FULL40, weight_col).fit(train) for n in ("rf", "lr", "gbt")}
        model = M.stack_from_fitted(fitted, ["rf", "lr", "gbt"], train, FULL40, weight_col)
        row = ("stack", *metric_row(model, test, "stack"))
    return _rows(spark, [row], _METRICS_SCHEMA)


def stack_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by a fitted stack: base predictions, class, P(phishing)."""
    train, test = split(labelled_features(spark, data_dir))
    with persisted(train):
        model = fit_stack(train, ["rf", "gbt", "lr"])
    return score_stack(model, test).select(
        "_c0", "label", "base_predictions", F.col("prediction").cast("int").alias("prediction"),
        F.col("s").alias("p_phishing"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 features ranked by importance in a class-weighted random forest."""
    with feature_sides(spark, data_dir) as (train, _):
        model = M.single_pipeline("rf", FULL40, "class_weight").fit(class_weights(train))
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(FULL40, importances), key=lambda fi: (-fi[1], fi[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return _rows(spark, rows, "feature string, importance double, rank int")


def model_save_load(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Saves rf, gbt, lr and a stack, reloads each by name and compares their scores."""
    folder = models_dir or scratch_path(spark, "models")
    out = []
    known = (*M.MODEL_NAMES, "stack")
    with feature_sides(spark, data_dir) as (train, test):
        fitted = {n: M.single_pipeline(n, FULL40).fit(train) for n in M.MODEL_NAMES}
        fitted["stack"] = fit_stack(train, ["rf", "gbt", "lr"], fitted=fitted)
        for name, model in fitted.items():
            M.save_model(model, M.model_path(folder, name))
            again = M.load_model(spark, folder, name, known)
            a = M.scores(model.transform(test)).select("_c0", F.col("prediction").alias("p1"), F.col("s").alias("s1"),
                                                      vector_to_array_col("probability").alias("v1"))
            b = M.scores(again.transform(test)).select("_c0", F.col("prediction").alias("p2"),
                                                      vector_to_array_col("probability").alias("v2"))
            same = (F.col("p1") == F.col("p2")) & (F.col("v1") == F.col("v2"))
            r = a.join(b, "_c0").agg(F.count(F.lit(1)).alias("n"), F.count_if(same).alias("eq")).collect()[0]
            out.append((name, r["n"], r["eq"]))
    return _rows(spark, out, "model_name string, n_rows bigint, n_equal bigint")


# ---- tuning -------------------------------------------------------------

def first_accepted_search(spark: SparkSession, data_dir: str, search_type: str) -> tuple[str, dict]:
    """Model name and typed grid of the earliest accepted request of a search type."""
    from linkscope.plans.requests import accepted_grids
    rows = accepted_grids(spark, data_dir).where(F.col("search_type") == search_type).orderBy("request_id").limit(1).collect()
    if not rows:
        raise ValueError(f"no accepted request of search type {search_type!r}")
    r = rows[0]
    grid = M.typed_grid(r["model_name"], [(p["name"], p["values"]) for p in (r["user_params"] or [])])
    return r["model_name"], grid


_TUNE_SCHEMA = ("model_name string, n_candidates bigint, best_params map<string,string>, "
                "search_auc double, test_auc double")


def run_tuning(spark: SparkSession, data_dir: str, name: str, grid: dict, method: str,
               max_candidates: int | None = None):
    """Searches ``grid`` on the training side; returns summary and per-candidate rows."""
    with feature_sides(spark, data_dir) as (train, test):
        best_model, maps, scores_ = M.tune(name, train, FULL40, grid, method, max_candidates)
        best = M.best_index(scores_)
        M.save_model(best_model, M.model_path(scratch_path(spark, "models"), f"tuned_{name}"))
        test_auc = metric_row(best_model, test, name)[4]
    summary = (name, len(maps), M.params_text(maps[best]), float(scores_[best]), test_auc)
    report = [(M.params_text(m), float(s), i == best) for i, (m, s) in enumerate(zip(maps, scores_))]
    return summary, report


def _search_space(spark: SparkSession, data_dir: str, search_type: str, preset: str | None):
    """A preset grid by model name (opt-in), else the earliest accepted request's grid."""
    if preset is not None:
        if preset not in M.PRESET_GRIDS:
            raise ValueError(f"no preset grid for {preset!r}")
        return preset, M.PRESET_GRIDS[preset]
    return first_accepted_search(spark, data_dir, search_type)


def tune_cv(spark: SparkSession, data_dir: str, max_candidates: int | None = None,
            preset: str | None = None) -> DataFrame:
    """3-fold cross-validated search over the earliest accepted grid request.

    ``preset='rf'`` (or gbt, lr) searches that model's preset grid instead;
    with ``max_candidates`` a seeded sample of it.
    """
    name, grid = _search_space(spark, data_dir, "grid", preset)
    summary, _ = run_tuning(spark, data_dir, name, grid, "cv", max_candidates)
    return _rows(spark, [summary], _TUNE_SCHEMA)


def tune_holdout(spark: SparkSession, data_dir: str, max_candidates: int | None = None,
                 preset: str | None = None) -> DataFrame:
    """Single-holdout search over the earliest accepted random-search request (or a preset grid)."""
    name, grid = _search_space(spark, data_dir, "random", preset)
    summary, _ = run_tuning(spark, data_dir, name, grid, "holdout", max_candidates)
    return _rows(spark, [summary], _TUNE_SCHEMA)


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of the cross-validated search with its score and the winner."""
    name, grid = first_accepted_search(spark, data_dir, "grid")
    _, report = run_tuning(spark, data_dir, name, grid, "cv")
    return _rows(spark, report, "params map<string,string>, auc double, is_best boolean")


def experiment_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """rf, gbt, lr and their stack, once with class weights and once with oversampling.

    The stack is a logistic regression over the three fitted bases' 0/1
    predictions (order rf, lr, gbt) followed by the features, weighted under
    'weights'. Only training rows are balanced; the test side is untouched.
    """
    from linkscope.operators.smote import balance_features
    checkpoint_dir(spark)
    out = []
    with feature_sides(spark, data_dir) as (train, test):
        for balancing in ("weights", "smote"):
            if balancing == "weights":
                rows, weight_col = class_weights(train), "class_weight"
            else:
                rows, weight_col = balance_features(train, FULL40).checkpoint(), None
            with persisted(rows):
                fitted = {n: M.single_pipeline(n, FULL40, weight_col).fit(rows) for n in M.MODEL_NAMES}
                fitted["stack"] = M.stack_from_fitted(fitted, ["rf", "lr", "gbt"], rows, FULL40, weight_col)
                for name in ("rf", "gbt", "lr", "stack"):
                    out.append((balancing, name, *metric_row(fitted[name], test, name)))
    return _rows(spark, out, "balancing string, " + _METRICS_SCHEMA)
