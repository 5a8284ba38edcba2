import re

import numpy as np
import pyarrow as pa
import pytest

from cohortscope.llm.url_rules import SITE_RULES, bloom_filter, judge_urls, possible_rules, rule_keys

URLS = ["https://A.example.org/es/1", "http://example.org/en/12?x=/es/", "http://notexample.org/en/12", "https://x.com/fr/", "https://x.com/FR/", "https://com/de/#a", "ftp://a.net",
        "http://example.org", "http://org/?://com/de/", "no scheme", None, "", "http://com.example.org/es/?a#b", "x://É.Org/a\nb", "http://u:p@com:80/de/", "http://.com/fr/x", "a://b://com/fr/"]


def brute(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p) and host]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("rules", [SITE_RULES, [], SITE_RULES + [(f"h{i}.com", f"/{i}", "block") for i in range(2000)]])
def test_longest_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2 + ["http://a.h7.com/77"])], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: brute(u, rules) for i, u in enumerate(URLS * 2 + ["http://a.h7.com/77"])}


def test_empty_table_and_long_addresses(spark):
    rules = spark.createDataFrame([("a.org", "/" + "x" * n, "block") for n in range(400)] + [("é.org", "/é", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, rules).count() == 0
    pages = spark.createDataFrame([(1, "http://w.a.org/" + "x" * 300_000), (2, "http://é.org/éa"), (3, "http://b.org/" + "x" * 300_000), (None, "http://é.org/è")], "page_id long, url string")
    got = {r.page_id: r.rule for r in judge_urls(pages, rules).collect()}
    assert got == {1: "a.org/" + "x" * 399, 2: "é.org/é", 3: None, None: None}


def test_few_unlisted_addresses_pass_the_filter(spark):
    names = lambda kind, n: pa.array([f"{kind}{i}.com" for i in range(n)])
    batch = pa.RecordBatch.from_arrays([names("listed", 5000), pa.array(["/p"] * 5000)], ["host", "path"])
    keys = np.concatenate([b.column("hash").to_numpy() for b in rule_keys([batch])])
    table = bloom_filter(spark.createDataFrame([(int(k),) for k in keys], "hash long"), len(keys))
    paths = pa.array(["/page"] * 5000)
    assert len(possible_rules(names("listed", 5000), paths, table, np.array([2]))[0]) == 5000
    assert len(possible_rules(names("other", 5000), paths, table, np.array([2]))[0]) < 50
