"""Plan shape: featurizing stays in the JVM without shuffles; a stack scores without joins."""

import os


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_featurizing_has_no_python_and_no_exchange(spark, small_dir):
    from linkscope.operators.featurize import with_lexical_features
    from linkscope.sources import tables
    plan = _plan(with_lexical_features(tables.feed(spark, small_dir)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    from linkscope.sources import tables
    df = tables.feed(spark, small_dir).where(F.col("_c0") < 10).select("_c0", "url")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(_c0), LessThan(_c0,10)]" in plan
    assert "ReadSchema: struct<_c0:bigint,url:string>" in plan


def test_stack_scores_without_joins(spark, data_root):
    from linkscope.plans.training import feature_sides, fit_stack, score_stack
    with feature_sides(spark, os.path.join(data_root, "sf0.001")) as (train, test):
        model = fit_stack(train, ["rf", "lr"])
        scored = score_stack(model, test)
        plan = _plan(scored)
        assert "Join" not in plan.split("InMemoryRelation")[0]
        assert scored.count() == test.count()
