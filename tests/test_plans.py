"""Physical-plan checks: pruning and pushdown reach the fact scan, fact rows never enter Python
or a single partition, and results do not depend on the number of shuffle partitions."""

from cohortscope.plans import extract, flows, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_prunes_columns_and_keeps_fact_rows_in_the_jvm(spark, data_root):
    plan = _plan(extract.extract_from_dir(spark, f"{data_root}/sf0.001"))
    fact_scan = [line for line in plan.splitlines() if "job_movements" in line and "FileScan" in line]
    assert fact_scan and "salario_mensal" not in fact_scan[0] and "declared_at" not in fact_scan[0]
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan


def test_family_panel_pushes_filters(spark, data_root):
    plan = _plan(series.family_monthly_panel_job(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(mes), IsNotNull(ano)" in plan or "isnotnull(mes" in plan
    assert "partial_sum" in plan and "SinglePartition" not in plan


def test_flows_clean_labels_on_the_dimension_only(spark, data_root):
    plan = _plan(flows.flows_from_dir(spark, f"{data_root}/sf0.001"))
    python_stages = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert python_stages and all("_clean_label_udf(raw#" in line for line in python_stages)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, flows.series_from_dir(spark, data_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, flows.series_from_dir(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one


def test_group_flags_read_each_input_twice_at_most(spark, data_root):
    from cohortscope.plans.exposure import groups_from_dir
    plan = groups_from_dir(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 8
