"""URL filtering with host rules, a blocked Bloom filter and an exact join.

Few pages of a crawl are on a block list, and the list itself can be large. The
list's canonical URLs set bits in a register-blocked Bloom filter: each URL sets
a few bits of one 64-bit block. The filter has a fixed largest size, so it can be
broadcast whatever the list's length; pages whose bits are not all set are
certainly unlisted. Only the others go through the shuffled join with the list,
which removes the filter's false hits. Everything is built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most this many 16-byte rows, so its broadcast stays under 8 MB.
MAX_BLOCKS = 1 << 18
URLS_PER_BLOCK = 4
BITS_PER_URL = 4

# (host, path prefix, verdict); a rule holds for its host and all subdomains.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# The usual words for gambling and for mail-order pills, for callers without a list of their own.
SPAM_HOST_WORDS = (
    "baccarat", "bet", "bets", "betting", "bingo", "blackjack", "bookmaker", "bookmakers", "casino", "casinos", "gamble",
    "gambling", "jackpot", "jackpots", "lotto", "poker", "roulette", "slots", "sportsbook", "wager", "wagering",
    "cialis", "kamagra", "levitra", "phentermine", "pill", "pills", "sildenafil", "tadalafil", "tramadol", "viagra", "xanax",
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null or without '://'."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return host, path


def canonical_url(host: Column, path: Column) -> Column:
    """Host without a leading 'www.' or 'm.' and path without a page suffix or closing slash.

    Scheme, query and fragment do not count; null when the host is empty.
    """
    site = F.regexp_replace(host, "^(www|m)\\.", "")
    page = F.regexp_replace(path, "(\\.html?|/+)$", "")
    return F.when(host != "", F.concat(site, page))


def rule_for(host: Column, path: Column, rules=HOST_RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits.

    Among rules of equal length the one with the longer host wins.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def _bits(url: Column) -> Column:
    """The bits that a URL sets in its block."""
    h = F.xxhash64(url, F.lit("bits"))
    shifts = [F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS_PER_URL)]
    return reduce(Column.bitwiseOR, (F.call_function("shiftleft", F.lit(1).cast("long"), s) for s in shifts))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of a table with a column `url`: one row (block, bits) for each block in use."""
    return listed.groupBy(_block(F.col("url"), blocks).alias("_block")).agg(F.bit_or(_bits(F.col("url"))).alias("_set"))


def spam_host_urls(pages: DataFrame, words=SPAM_HOST_WORDS) -> DataFrame:
    """Canonical URLs, each once, of the pages whose host name has one of the words.

    Only whole words count, as dots, hyphens and the port's colon part them. words are in lower case.
    """
    host, path = url_parts(F.col("url"))
    spam = F.arrays_overlap(F.split(host, "[.:-]"), F.array(*map(F.lit, words)).cast("array<string>"))
    return pages.select(canonical_url(host, path).alias("url"), spam.alias("spam")).filter("spam").select("url").distinct()


def filter_urls(pages: DataFrame, listed: DataFrame, rules=HOST_RULES) -> DataFrame:
    """Judge every page by the host rules, else by a list of canonical URLs.

    pages needs page_id and url, listed a column url of distinct canonical URLs.
    Returns page_id, host, path, rule, verdict (allow or block), canonical_url and
    listed. One row per input row, repeated rows included. A null or malformed URL
    has an empty host and path, fits no rule and is allowed. Further columns of
    pages are not returned.
    """
    size = max(1, min(MAX_BLOCKS, -(-listed.count() // URLS_PER_BLOCK)))
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), says.alias("_says"), canonical_url(F.col("host"), F.col("path")).alias("canonical_url"))
    probed = judged.withColumn("_block", _block(F.col("canonical_url"), size)).join(
        F.broadcast(bloom_filter(listed, size)), "_block", "left"
    )
    bits = _bits(F.col("canonical_url"))
    possible = F.coalesce(F.col("canonical_url").isNotNull() & (F.col("_set").bitwiseAND(bits) == bits), F.lit(False))
    # An unlisted page has a null key, which Spark's outer join keeps without a match.
    probed = probed.withColumn("_key", F.when(possible, F.col("canonical_url")))
    found = probed.filter("_key is not null").join(
        listed.select(F.col("url").alias("_key"), F.lit(True).alias("_hit")), "_key", "left"
    )
    columns = [
        "page_id", "host", "path", "rule",
        F.coalesce("_says", F.when(F.col("_hit"), "block").otherwise("allow")).alias("verdict"),
        "canonical_url", F.coalesce("_hit", F.lit(False)).alias("listed"),
    ]
    missed = probed.filter("_key is null").withColumn("_hit", F.lit(False))
    return found.select(columns).unionByName(missed.select(columns))
