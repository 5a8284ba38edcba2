"""Relational jobs against their SQL statements on the smallest scale and on the dirty tables."""

import pytest

from cohortscope.plans import comparison, exposure, extract, flows, incremental, movements, occupations, quality, series
from cohortscope.plans import relational_sql as sql
from comparison import diff, duck

JOBS = [
    ("movement_extract", extract.movement_extract_job, sql.MOVEMENT_EXTRACT_SQL, 10),
    ("hierarchy_lookup", exposure.hierarchy_lookup_job, sql.HIERARCHY_LOOKUP_SQL, 10),
    ("task_exposure", exposure.task_exposure_job, sql.TASK_EXPOSURE_SQL, 7),
    ("task_exposure_checks", exposure.task_exposure_checks_job, sql.TASK_EXPOSURE_CHECKS_SQL, 7),
    ("task_exposure_counts", exposure.task_exposure_counts_job, sql.TASK_EXPOSURE_COUNTS_SQL, 10),
    ("group_exposure", exposure.group_exposure_job, sql.GROUP_EXPOSURE_SQL, 7),
    ("group_exposure_ranks", exposure.group_exposure_ranks_job, sql.GROUP_EXPOSURE_RANKS_SQL, 10),
    ("cohort_membership", exposure.cohort_membership_job, sql.COHORT_MEMBERSHIP_SQL, 7),
    ("cohort_csv_round_trip", exposure.cohort_csv_round_trip_job, sql.COHORT_MEMBERSHIP_SQL, 7),
    ("monthly_net_flows", flows.monthly_net_flows_job, sql.MONTHLY_NET_FLOWS_SQL, 10),
    ("cohort_time_series", flows.cohort_time_series_job, sql.COHORT_TIME_SERIES_SQL, 10),
    ("crosswalk_coverage", flows.crosswalk_coverage_job, sql.CROSSWALK_COVERAGE_SQL, 10),
    ("minor_group_time_series", flows.minor_group_time_series_job, sql.MINOR_GROUP_TIME_SERIES_SQL, 10),
    ("decode_movements", extract.decode_movements_job, sql.DECODE_MOVEMENTS_SQL, 10),
    ("directory_clean_labels", quality.directory_clean_labels_job, sql.DIRECTORY_CLEAN_LABELS_SQL, 10),
    ("movement_validation", quality.movement_validation_job, sql.MOVEMENT_VALIDATION_SQL, 10),
    ("incremental_extract_merge", incremental.incremental_extract_merge_job, sql.MOVEMENT_EXTRACT_SQL, 10),
    ("family_monthly_panel", series.family_monthly_panel_job, sql.FAMILY_MONTHLY_PANEL_SQL, 10),
    ("regularize_monthly", series.regularize_monthly_job, sql.REGULARIZE_MONTHLY_SQL, 10),
    ("interpolate_linear", series.interpolate_linear_job, sql.INTERPOLATE_LINEAR_SQL, 10),
    ("did_panel", comparison.did_panel_job, sql.DID_PANEL_SQL, 10),
    ("did_pre_trends", comparison.did_pre_trends_job, sql.DID_PRE_TRENDS_SQL, 7),
    ("occupation_exposure", occupations.occupation_exposure_job, sql.OCCUPATION_EXPOSURE_SQL, 7),
    ("municipality_exposure", occupations.municipality_exposure_job, sql.MUNICIPALITY_EXPOSURE_SQL, 7),
    ("cohort_change_breakdown", movements.cohort_change_breakdown_job, sql.COHORT_CHANGE_BREAKDOWN_SQL, 7),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement,digits", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_relational_sql(spark, data_root, scale, name, job, statement, digits):
    data_dir = f"{data_root}/{scale}"
    extra, missing = diff(job(spark, data_dir).collect(), duck(data_dir).execute(statement).fetchall(), digits)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def test_limited_extract_is_a_sub_multiset(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    full = extract.extract_from_dir(spark, data_dir).collect()
    part = extract.limited_extract_job(spark, data_dir, k=100).collect()
    extra, _ = diff(part, full)
    assert len(part) == 100 and not extra
    assert len(extract.limited_extract_job(spark, data_dir, k=10 ** 9).collect()) == len(full)


def test_approx_distinct_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(data_dir).execute(
        "SELECT ano, mes, COUNT(DISTINCT cbo_2002), COUNT(DISTINCT id_municipio) FROM job_movements "
        "WHERE ano IS NOT NULL AND mes IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = extract.approx_distinct_occupations_job(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        occ, mun = exact[(r.ano, r.mes)]
        assert abs(r.n_occupations - occ) <= 0.05 * occ and abs(r.n_municipalities - mun) <= 0.05 * mun


def test_sensitivity_at_k10_equals_the_flagship(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    by_k = flows.cohort_exposure_sensitivity_job(spark, data_dir)
    ten = sorted(map(tuple, by_k.where("k = 10").select("date", "cat", "net_jobs").collect()))
    assert ten == sorted(map(tuple, flows.series_from_dir(spark, data_dir).collect()))
    assert {r.k for r in by_k.select("k").distinct().collect()} == {5, 10, 20}


def test_stored_sql_extract_matches_the_dataframe_job(spark, data_root):
    data_dir = f"{data_root}/odd"
    via_sql = extract.sql_extract(spark, data_dir, sql.MOVEMENT_EXTRACT_SQL).collect()
    extra, missing = diff(via_sql, extract.extract_from_dir(spark, data_dir).collect())
    assert not extra and not missing
