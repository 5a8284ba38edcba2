import math

from pyspark.sql import functions as F

from pyspark.sql import types as T
from cohortscope.functions.dates import month_start, parse_date_lenient
from cohortscope.functions.stats import normal_cdf
from cohortscope.functions.text import clean_label, normalize_key, strip_accents, trim_unicode
from cohortscope.schemas import COHORT_MEMBERSHIP
from cohortscope.session import new_run_dir
from cohortscope.sources import read_csv, write_csv_file


def test_strip_accents_edge_cases(spark):
    df = spark.createDataFrame([("TÉCNICOS",), ("ação",), ("1º",), ("ß",), (None,), ("ﬁo",)], "s string")
    got = [r[0] for r in df.select(strip_accents("s")).collect()]
    assert got == ["TECNICOS", "acao", "1o", "ß", None, "fio"]


def test_trim_removes_all_python_whitespace(spark):
    text = "\t  Label  \n\x1c"
    df = spark.createDataFrame([(text,), (" x ",)], "s string")
    assert [r[0] for r in df.select(trim_unicode("s")).collect()] == [text.strip(), "x"]
    assert [r[0] for r in df.select(clean_label("s")).collect()] == ["Label", "x"]
    assert df.select(normalize_key(F.lit(" Draft PLANS\t"))).first()[0] == "draft plans"


def test_month_dates(spark):
    df = spark.createDataFrame([(2020, 1, "2020-01-01"), (2020, 11, "x"), (2020, 13, None), (None, 2, "2021-02-30")],
                               "y int, m int, s string")
    rows = df.select(month_start("y", "m").alias("d"), parse_date_lenient("s").alias("p")).collect()
    assert [str(r.d) for r in rows] == ["2020-01-01", "2020-11-01", "None", "None"]
    assert [str(r.p) for r in rows] == ["2020-01-01", "None", "None", "None"]


def test_normal_cdf(spark):
    df = spark.createDataFrame([(-1.959964,), (0.0,), (-8.0,)], "x double")
    got = [r[0] for r in df.select(normal_cdf(F.col("x"))).collect()]
    for g, x in zip(got, [-1.959964, 0.0, -8.0]):
        assert math.isclose(g, 0.5 * math.erfc(-x / math.sqrt(2)), rel_tol=1e-12)


def test_csv_round_trip_keeps_infinity_null_and_accents(spark):
    rows = [("11-1", 1.5, float("inf"), 0.0, None, 1, 0, 0, 1, "top_10"),
            ("Técnicos, \"x\"", -0.1, float("-inf"), None, 1e-300, 0, 1, 1, 0, "bottom_10"),
            ("ação", 0.1 + 0.2, 2.0, 3.0, 4.0, None, 0, 0, 0, "top_10_aug")]
    df = spark.createDataFrame(rows, COHORT_MEMBERSHIP)
    path = write_csv_file(df, new_run_dir(spark, "csv_test"))
    back = read_csv(spark, path, COHORT_MEMBERSHIP).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_csv_reads_both_spellings_of_infinity(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\ninf,1\n-inf,2\nInfinity,3\n,4\n2.5,5\n")
    rows = read_csv(spark, str(tmp_path / "t.csv"), T.StructType().add("a", "double").add("b", "integer")).collect()
    assert [r.a for r in sorted(rows, key=lambda r: r.b)] == [float("inf"), float("-inf"), float("inf"), None, 2.5]
