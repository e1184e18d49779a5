"""URL verdicts against a plain Python version of the rules."""

from pyspark.sql import functions as F

from staylens.llm import url_filter

URLS = [
    "https://www.Shop.EXAMPLE.com/de/1.html?a=1",
    "http://shop.example.com/de/1/",
    "https://a.example.net/en/2",
    "https://a.example.net/fr/2#top",
    "https://example.net",
    "https://notexample.net/en/3",
    "x://org/fr/9?u=http://b.net/",
    "https://casino.example.com/en/7?x=1",
    "http://m.casino.example.com/en/7.html",
    "no scheme", "", None, "://", "https://casino.example.com/en/7?x=1",
]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    slash = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    return rest[:slash].lower(), rest[slash:cut]


def judge(host, path):
    fits = [r for r in url_filter.HOST_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_verdicts_equal_plain_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("verdict", F.lit("clash"))
    listed = url_filter.spam_host_urls(pages)
    assert [r.url for r in listed.collect()] == ["casino.example.com/en/7"]
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, listed).collect()}
    assert len(rows) == len(URLS)
    for k, url in enumerate(URLS):
        host, path = split(url)
        rule = judge(host, path)
        assert (rows[k].host, rows[k].path) == (host, path)
        assert rows[k].rule == (rule and rule[0] + rule[1])
        assert rows[k].verdict == (rule[2] if rule else "block" if "casino" in host else "allow")


def test_only_whole_words_mark_a_host(spark):
    hosts = ["alphabets.example.org", "spills.example.org", "Online-Poker.example.org", "free.bet:443", "junk.example.org"]
    pages = spark.createDataFrame([(f"http://{h}/en/1",) for h in hosts], "url string")
    assert {r.url for r in url_filter.spam_host_urls(pages).collect()} == {"online-poker.example.org/en/1", "free.bet:443/en/1"}
    assert [r.url for r in url_filter.spam_host_urls(pages, ["junk"]).collect()] == ["junk.example.org/en/1"]
    assert url_filter.spam_host_urls(pages, []).count() == 0


def test_filter_has_no_false_misses_and_the_join_no_false_hits(spark):
    listed = spark.range(5000).select(F.concat(F.lit("h.example/"), F.col("id")).alias("url"))
    pages = spark.range(20000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h.example/"), F.col("id")).alias("url"))
    found = url_filter.filter_urls(pages, listed, rules=()).filter("listed").agg(F.count("*"), F.max("page_id")).first()
    assert tuple(found) == (5000, 4999)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.filter_urls(pages, url_filter.spam_host_urls(pages)).count() == 0
