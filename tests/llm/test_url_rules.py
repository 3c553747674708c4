"""URL rules against a plain search over host suffixes and path starts."""

import re

import pytest

from svcwatch.llm.url_rules import SITE_RULES, judge_pages_job, judge_urls

URLS = [
    None, "", "example.net/en/1", "http://a.example.net/en/1?x#y", "https://EXAMPLE.NET/en/", "https://example.net/fr/en/", "http://net", "http://net/", "http://xnet/a", "http://x.net",
    "http://a.org/fr/2", "http://a.org/FR/2", "http://example.com/de/1", "http://badexample.com/de/1", "http://b.example.com/x/example.com/de/", "ftp://a.org?q=/fr/", "http://a.b/://c.net/d",
    "http://a.net/" + "x" * 5000, "http://" + "a." * 3000 + "net/", "http://.net/", "http:///net/", "http://ü.net/ß\n/z", "http://a.net:80/b",
]


def judged(url, rules):
    m = re.match(r"(?s)[^\0]*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(v, r) for v, r in rules if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    verdict, rule = max(fits, key=lambda f: len(f[1])) if fits else ("allow", None)
    return host, path, rule, verdict


@pytest.mark.parametrize("rules", [SITE_RULES, SITE_RULES + tuple(("block", f"host{i}.example.org/part/{i}") for i in range(30))])
def test_rules_match_a_plain_search(spark, rules):
    urls = URLS + [f"http://www.host{i}.example.org/part/{j}" for i in (0, 7, 29) for j in (0, 7, 29)]
    docs = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(docs, rules).collect()}
    assert got == {i: judged(u, rules) for i, u in enumerate(urls)}


def test_wildcards_match_a_plain_glob_search(spark):
    rules = ["example.com/*/ads/", "example.com/a?/x", "*.shop.net/", "sh?p.net/*", "*/track*er?.js", "ex*.org/p**q/?*z", "a?b.net/", "net/ß?/*é/end", "x*y.com/" + "long/" * 14 + "*/tail"]
    urls = [u for u in URLS if u and len(u) < 100] + [f"http://{host}{path}" for host in ("example.com", "www.example.com", "shop.net", "a.shop.net", "shp.net", "extra.org", "a.b.net", "aéb.net", "aééb.net", "x.y.com", "xy.com") for path in (
        "", "/", "/ads/", "/a/ads/", "/a/b/ads/1", "//ads/", "/*/ads/", "/ab/x", "/aé/x", "/a日/x", "/a/x", "/aéé/x", "/js/x.com/", "/track/er1.js", "/a/tracker.js", "/tracker日.js", "/pq/z", "/pq/az", "/p/q/日/z", "/ßa/é/end", "/ßé/xé/end", "/ß/é/end", "/a.shop.net/",
        "/" + "long/" * 14 + "x/tail", "/" + "long/" * 14 + "tail",
    )]
    docs = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def pattern(rule):
        host, path = rule.split("/", 1)
        host, path = (re.escape(part).replace(r"\*", many).replace(r"\?", one) for part, many, one in ((host, "[^/]*", "[^/]"), (path, ".*", ".")))
        return re.compile(rf"(?s)[^/]*\.{host}/{path}")

    for rule in rules:
        got = {urls[r.page_id] for r in judge_urls(docs, [("block", rule)]).where("verdict = 'block'").collect()}
        want = {u for u in urls if pattern(rule).match("." + "".join(judged(u, [])[:2]))}
        assert got == want and want, rule
    together = {urls[r.page_id]: r.rule for r in judge_urls(docs, [("block", rule) for rule in rules]).collect()}
    assert together == {u: max((r for r in rules if pattern(r).match("." + "".join(judged(u, [])[:2]))), key=len, default=None) for u in urls}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), SITE_RULES).count() == 0


def test_all_pages(spark, sf0001):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages_job(spark, sf0001).collect()}
    assert got == {i: judged(u, SITE_RULES) for i, u in pages.items()}
