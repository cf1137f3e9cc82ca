"""The physical plans keep the properties the jobs are designed around."""

import re

from panelcast.plans import jobs_forecasts as jf
from panelcast.plans.common import stages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_shuffles_once_by_id_and_pushes_the_end_date(spark, root):
    st = stages(spark, f"{root}/sf0.01")
    text = plan(st.joined)
    shuffles = re.findall(r"(?<!Broadcast)Exchange (\w+)\(([^,)]*)", text)
    assert [(kind, key.split("#")[0]) for kind, key in shuffles] == [("hashpartitioning", "id")]
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert re.search(r"PushedFilters: \[.*LessThan\(date,2023-04-01", text)


def test_forecast_alignment_is_one_pass(spark, root):
    text = plan(jf._aligned(spark, f"{root}/sf0.01"))
    assert "Union" not in text
    assert text.count("ext_forecasts.parquet") == 1


def test_cross_section_ranking_uses_a_global_sort(spark, root):
    from panelcast.operators.portfolio import portfolio_weights

    text = plan(portfolio_weights(jf._aligned(spark, f"{root}/sf0.001")))
    assert "Window" not in text.split("Scan ExistingRDD")[0] or "rangepartitioning" in text
    assert "row_number" not in text


def test_folds_and_settings_add_no_jobs(spark):
    from panelcast.models.trees import Boosters, BoostingParams

    rows = spark.range(3000).selectExpr("id", "rand(1) AS x", "rand(2) AS ret_next", "int(id % 3) AS fold").cache()
    jobs = []
    for held in ([0], [0, 1, 2] * 2):
        models = Boosters(rows, ["x"], "ret_next", [BoostingParams(rounds=2)] * len(held), held, node_rows=1000)
        spark.sparkContext.setJobGroup(f"boosting-{len(held)}", "")
        models.grow(list(range(len(held))))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{len(held)}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= 1.5 * jobs[0]
