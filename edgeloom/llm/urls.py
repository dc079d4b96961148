"""Judge page addresses by rules and by a list of unwanted URLs.

The list is matched on canonical URLs, so spellings of one address count as
one.  A blocked Bloom filter of the list (Putze, Sanders and Singler, 2007)
is small enough to send to every task.  Addresses that it cannot contain are
settled on the spot, without a shuffle; the few possible hits go through an
exact join with the list, which removes the false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, make_room, read_documents
from edgeloom.operators.joins import join_grouped
from edgeloom.sources.workspace import cut_lineage

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Holds for ``host``, its subdomains, and paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
]

# A block of the filter has four words of 64 bits; a URL sets two bits in each.
WORDS = 4
BITS_PER_URL = 16
# The filter never exceeds 32 MB.  A longer list only makes it less choosy.
MOST_BLOCKS = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that say where a visitor came from, not what is shown.
TRACKING = r"^(?:utm_[^=]*|ref|fbclid|gclid)(?:=|$)"


def url_host(url: Column) -> Column:
    """What follows ``://`` up to the path, in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for all forms of an address: no scheme, ``www.``, default
    port, closing slash, fragment or tracking parameters, and the other
    parameters sorted.  Null for a text that is no absolute URL."""
    host = F.regexp_replace(url_host(url), r"\Awww\.|:(?:80|443)?\z", "")
    given = F.split(F.regexp_extract(url, r"(?s)\A.*?://[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    whole = F.concat(host, F.regexp_replace(url_path(url), r"/+\z", ""), query)
    return F.when(url.contains("://"), whole)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (its host and path)
    and ``verdict``; null if none does.  Of equally long ones, the first."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def filter_block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def filter_masks(url: Column) -> list[Column]:
    """The bits a URL sets in each word of its block."""
    drawn = F.xxhash64(url, F.lit("bits"))

    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(WORDS)]


def build_filter(listed: DataFrame, urls: int) -> tuple[DataFrame, int]:
    """The filter of a table of ``url``: one row per used block with the
    block's number and words, and how many blocks there are."""
    blocks = min(MOST_BLOCKS, max(1, urls * BITS_PER_URL // (64 * WORDS)))
    masks = filter_masks(F.col("url"))
    words = listed.select(filter_block(F.col("url"), blocks).alias("block"), *(m.alias(f"word_{w}") for w, m in enumerate(masks)))
    merged = words.groupBy("block").agg(*(F.bit_or(f"word_{w}").alias(f"word_{w}") for w in range(WORDS)))
    return cut_lineage(merged, "url-filter"), blocks


def find_listed(pages: DataFrame, url: str, listed: DataFrame, name: str = "listed") -> DataFrame:
    """Add ``name``: whether the canonical URL in the column ``url`` is in
    ``listed``, a table with a column ``url`` of canonical URLs.

    Null URLs are not listed.  Repeated rows stay, and so does an input
    column called ``name``, under a free variant of that name.
    """
    pages = make_room(pages, name)
    wanted = cut_lineage(listed.select("url").where(F.col("url").isNotNull()).distinct(), "listed-urls")
    words, blocks = build_filter(wanted, wanted.count())
    block = free_name(pages, "url_block")
    words = words.toDF(block, *(free_name(pages, c) for c in words.columns[1:]))
    hit = F.lit(True)
    for word, mask in zip(words.columns[1:], filter_masks(F.col(url))):
        hit &= F.col(word).bitwiseAND(mask) == mask
    # The filter's size is bounded, see MOST_BLOCKS.
    tested = pages.withColumn(block, filter_block(F.col(url), blocks)).join(F.broadcast(words), block, "left")
    possible = F.col(url).isNotNull() & F.coalesce(hit, F.lit(False))
    settled = tested.where(~possible).select(*pages.columns, F.lit(False).alias(name))
    found = free_name(pages, "listed_url")
    exact = wanted.select(F.col("url").alias(found))
    candidates = tested.where(possible).select(*pages.columns)
    joined = candidates.join(exact, candidates[url] == exact[found], "left")
    return settled.unionByName(joined.select(*pages.columns, F.col(found).isNotNull().alias(name)))


def judge(pages: DataFrame, listed: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    The longest rule that fits decides, and ``rule`` names it.  Elsewhere
    the addresses in ``listed`` (canonical, in a column ``url``) are blocked
    and all others allowed.  A text without ``://`` has no host or path and
    is allowed.  Input columns with these names stay under a free variant.
    """
    at = free_name(pages, url + "_judged")
    pages = pages.withColumn(at, F.col(url))
    added = ["host", "path", "rule", "verdict"]
    pages = make_room(pages, *added)
    names = [c for c in pages.columns if c != at]
    canonical, ruled, found = (free_name(pages, n) for n in ("canonical", "ruled", "found"))
    parsed = pages.withColumns({"host": url_host(F.col(at)), "path": url_path(F.col(at))})
    parsed = parsed.withColumn(ruled, fitting_rule(F.col("host"), F.col("path"), rules))
    # Only addresses without a rule need the list.
    parsed = parsed.withColumn(canonical, F.when(F.col(ruled).isNull(), canonical_url(F.col(at))))
    by_list = F.when(F.col(found), BLOCK).otherwise(ALLOW)
    return find_listed(parsed, canonical, listed, found).select(
        *names,
        "host",
        "path",
        F.col(ruled)["rule"].alias("rule"),
        F.coalesce(F.col(ruled)["verdict"], by_list).alias("verdict"),
    )


def mirror_urls(pages: DataFrame) -> DataFrame:
    """Canonical URLs whose article another address serves as well: all but
    the first address of each article, in the order of the alphabet.

    Pages without an ``<article>`` or an absolute URL are no mirrors.
    """
    article = F.regexp_extract("html", r"(?s)<article[^>]*>(.*)</article>", 1)
    served = pages.select(canonical_url(F.col("url")).alias("url"), article.alias("article"))
    served = served.where((F.trim("article") != "") & F.col("url").isNotNull())
    served = cut_lineage(served.select("url", F.md5("article").alias("article")), "articles")
    first = served.groupBy("article").agg(F.min("url").alias("original"))
    return join_grouped(served, first, "article").where("url != original").select("url").distinct()


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep: the rules decide first, then mirrors go."""
    pages = read_documents(spark, tables_dir, "pages")
    return judge(pages.select("page_id", "url"), mirror_urls(pages), RULES).drop("url")
