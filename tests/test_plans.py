"""Plan checks: lookups broadcast, no Python UDFs, no data-sized single-partition exchange."""

from starhouse.operators.dedup import latest_per_key
from starhouse.operators.keys import gapless_index
from starhouse.plans.jobs import Inputs
from starhouse.plans import reports as R
from starhouse.plans import star as S


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_shape(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    plan = _plan(inp.fact_sales)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The dedup (run once, into the staging table) is cut down before its shuffle.
    assert "WindowGroupLimit" in _plan(S.cleaned_sales(inp.sales))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the row counts of the tasks that numbered the rows meet in one partition.
            assert "__task" in "\n".join(lines[i: i + 4])


def test_reports_have_no_python_udfs(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    for df in (
        R.sales_by_year_and_type(inp.fact_sales, inp.dim_sale_date, inp.dim_sales_type),
        R.repeat_sale_price_change(inp.sales),
        R.monthly_market_sales_by_city(inp.sales, inp.table("properties")),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan


def test_newest_rows_stay_where_they_are_for_a_step_by_key(spark, data_dir):
    sales = Inputs(spark, f"{data_dir}/sf0.001").sales
    plan = latest_per_key(sales, "salesHistoryKey").groupBy("salesHistoryKey").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_numbering_the_fact_stores_only_its_columns(spark, data_dir, monkeypatch):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    numbered = []
    monkeypatch.setattr(S, "gapless_index", lambda df, order, name, start=0: numbered.append(df.columns) or gapless_index(df, order, name, start))
    inp.fact()
    assert "sale_day" not in numbered[-1]
