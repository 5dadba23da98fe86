"""URL verdicts against SQL and a plain loop over all rules."""

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.llm.urls import PAGE_VERDICTS_SQL, judge_urls, page_verdicts


def test_pages_match_sql(spark, sf_dir, duck_sf):
    assert_same_rows(rows_of_spark(page_verdicts(spark, sf_dir)), rows_of_duck(duck_sf, PAGE_VERDICTS_SQL))


def test_longest_fitting_rule_wins(spark):
    urls = [
        None, "", "no address", "http://", "HTTP://A.Example.NET", "http://example.net/x?y=/deep/1", "http://example.net/deep/12#a",
        "http://notexample.net/", "http://a.b.c.example.net//deep/1", "x://y://example.net/", "http://example.net/ü/1", "http://net/" + "p" * 50_000,
        "http://example.net/x\nhttp://other", "http://example.net:80/deep/1", "http://.../", "http://example.net/deep/12#a",
    ]
    rules = [("net", "/", "block"), ("example.net", "/", "allow"), ("example.net", "/deep/1", "block"), ("example.net", "/ü", "block"), ("net", "/ppp", "allow"), ("net", "/ppp", "block"), (None, "/", "block")]
    rules += [(f"site{i}.test", "/", "block") for i in range(500)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert got[i] == (host, path, rule, verdict), url
    assert len(got) == len(urls)


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([("http://a.test/",)], "url string")
    rules = spark.createDataFrame([("a.test", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0), default="block").select("rule", "verdict").first() == (None, "block")
    assert judge_urls(pages.unionAll(pages), rules).where("verdict = 'block'").count() == 2
