import random

from edgeloom.llm import urls as U

# Addresses made up for the test.
ODD = [
    None,
    "",
    "no address",
    "://",
    "http://",
    "HTTP://Sub.Example.ORG/es/1?x#y",
    "https://example.org?://a/b",
    "http://example.org#/es/",
    "http://notexample.org/es/a",
    "http://a.com/fr",
    "http://a.com/fr/\nmore",
    "x://A.ÄB.com/de/ü",
    "http://org/",
]


def slow_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark, 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def slow_rule(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_match_brute_force(spark):
    rnd = random.Random(1)
    made = [
        f"http{rnd.choice(['', 's'])}://{rnd.choice(['', 'm.', 'www.'])}{rnd.choice(['example', 'b'])}.{rnd.choice(['org', 'com', 'net'])}"
        f"{rnd.choice(['', '/', '/es/', '/en/1', '/en/2', '/fr/', '/de/x'])}{rnd.choice(['', '?q=/es/', '#z', '7'])}"
        for _ in range(300)
    ]
    texts = ODD + made
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, url string")
    listed = pages.where("page_id % 3 = 0").select(U.canonical_url(pages.url).alias("url"))
    names = {r.url for r in listed.collect()} - {None}
    canonical = {r[0]: r[1] for r in pages.select("page_id", U.canonical_url(pages.url)).collect()}
    rows = U.judge(pages, listed, U.RULES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        host, path = slow_parts(texts[r.page_id])
        rule = slow_rule(host, path, U.RULES)
        by_list = "block" if canonical[r.page_id] in names else "allow"
        want = (rule.host + rule.path, rule.verdict) if rule else (None, by_list)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want), texts[r.page_id]


def test_spellings_of_one_address(spark):
    same = ["http://www.a.net/x/?b=2&a=1&utm_source=z#top", "https://A.net:443/x?a=1&b=2", "http://a.net/x//?a=1&ref=q&b=2"]
    other = ["http://a.net/x?a=1", "http://a.net/X?a=1&b=2", "http://b.a.net/x?a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in same + other], "url string")
    found = [r[0] for r in df.select(U.canonical_url(df.url)).collect()]
    assert found[:3] == ["a.net/x?a=1&b=2"] * 3 and found[0] not in found[3:]


def test_exact_join_removes_false_positives(spark, monkeypatch):
    # One block for 3,000 URLs: the filter is full and lets everything through.
    monkeypatch.setattr(U, "MOST_BLOCKS", 1)
    rows = spark.range(6000).selectExpr("concat('a.net/', id) AS url", "id AS found")
    hot = rows.unionByName(spark.range(2000).selectExpr("'a.net/0' AS url", "0 AS found"))
    out = U.find_listed(hot, "url", rows.where("found % 2 = 0"), "found")
    assert out.columns == ["url", "found_1", "found"] and out.count() == 8000
    assert out.where("found != (found_1 % 2 = 0)").count() == 0


def test_mirrors_keep_one_address(spark):
    rows = [
        ("http://b.net/1", "<article>same</article>"),
        ("http://a.net/1#x", "<nav>n</nav><article class='c'>same</article>"),
        ("https://a.net/1/", "<article>same</article>"),
        ("http://c.net/1", "<article> </article>"),
        ("http://d.net/1", None),
        (None, "<article>same</article>"),
    ]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert [r.url for r in U.mirror_urls(pages).collect()] == ["b.net/1"]


def test_empty_tables_and_clashing_names(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "old", "h")], "page_id long, url string, verdict string, host string")
    none = pages.select("url").limit(0)
    out = U.judge(pages, none, U.RULES)
    assert out.columns == ["page_id", "url", "verdict_1", "host_1", "host", "path", "rule", "verdict"]
    assert tuple(out.first()) == (1, "http://a.net/x", "old", "h", "a.net", "/x", None, "allow")
    assert U.judge(pages.limit(0), pages.select("url"), U.RULES).count() == 0
    assert U.judge(pages, none, []).first().verdict == "allow"
