"""Judging page addresses by prefix rules and by a list of blocked addresses.

Rules decide first. The other addresses are looked up in the list: a blocked
Bloom filter of its canonical addresses, of bounded size, lets possible hits
through, and an exact join of those removes the false ones. All of it is
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.folder import read_table

#: (verdict, host, path): a rule holds for its host and all subdomains where the path starts with the rule's.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Parts of host names that mark spam sites.
SPAM_HOST_TERMS = ("casino", "bets", "pills")
MOST_BLOCKS = 1 << 20
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> dict[str, Column]:
    """The host, with A-Z in lower case, and the path; both empty if there is no `://`, or for null."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": host, "path": F.regexp_extract(text, _PARTS, 2)}


def canonical(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: no scheme, query, `www.` or `m.` before the host, nor a slash or `.html` at the end."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/|\.html)$", ""))


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits columns host and path; null if none does."""
    fits = [
        F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
               F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, from a second hash."""
    h = F.xxhash64(F.lit(7), key)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(h, 6 * i), F.lit(64)).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def listed_pages(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """pages (with column `canonical`) and whether each is in the list, as column `listed`.

    listed: one column of canonical addresses; null and empty ones list nothing.
    The filter has ten bits for each address up to MOST_BLOCKS blocks of 16
    bytes; for a longer list more false hits reach the exact join, and results
    stay the same.
    """
    name = listed.columns[0]
    listed = listed.select(F.col(name).alias("entry")).where("entry != ''").distinct()
    blocks = min(MOST_BLOCKS, max(64, 1 << (listed.count() * 10 // 64).bit_length()))
    bloom = listed.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("word"))
    # the filter has at most MOST_BLOCKS rows of two numbers
    probed = pages.join(F.broadcast(bloom), _block(F.col("canonical"), blocks) == F.col("block"), "left")
    wanted = _bits(F.col("canonical"))
    possible = F.coalesce(F.col("word").bitwiseAND(wanted) == wanted, F.lit(False))
    hits = probed.where(possible).drop("block", "word").join(listed, F.col("canonical") == F.col("entry"), "left")
    rest = probed.where(~possible).drop("block", "word")
    return hits.withColumn("listed", F.col("entry").isNotNull()).drop("entry").unionByName(rest.withColumn("listed", F.lit(False)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, url: str = "url") -> DataFrame:
    """pages with host, path, rule and verdict; columns of these names are replaced.

    verdict is the longest fitting rule's, else `block` for addresses in the list
    and `allow` for all others. Addresses without `://` fit no rule and are allowed.
    """
    # the page's own columns travel in one, where none of the columns below can meet them
    parsed = pages.select(F.struct("*").alias("page"), *[c.alias(n) for n, c in host_and_path(F.col(url)).items()])
    parsed = parsed.withColumn("site", matching_rule(rules)).withColumn("canonical", canonical(F.col("host"), F.col("path")))
    # only addresses without a rule need the list
    ruled = parsed.where("site is not null").withColumn("listed", F.lit(False))
    both = ruled.unionByName(listed_pages(parsed.where("site is null"), listed))
    verdict = F.coalesce(F.col("site.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    own = [F.col("page").getField(c).alias(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return both.select(*own, "host", "path", F.col("site.rule").alias("rule"), verdict.alias("verdict"))


def spam_addresses(pages: DataFrame, terms: Sequence[str] = SPAM_HOST_TERMS, url: str = "url") -> DataFrame:
    """Canonical addresses of the pages whose host name holds a spam term."""
    parsed = pages.select(*[c.alias(n) for n, c in host_and_path(F.col(url)).items()])
    return parsed.where(F.col("host").rlike("|".join(terms))).select(canonical(F.col("host"), F.col("path")).alias("canonical"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address, by the site rules and the list of spam addresses."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spam_addresses(pages)).select("page_id", "host", "path", "rule", "verdict")
