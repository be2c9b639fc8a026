"""Judge page addresses by rules for hosts and paths, and by a list of known addresses.

Rules and listed addresses are keys of one table. Each address has few keys that could be in it:
its host or a parent domain with the start of its path, and its canonical form. A blocked Bloom
filter, one 64-bit word per block, turns most keys away; the rest meet the table in an exact
join, which removes the filter's false positives. All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.operators.joins import spread_join
from revtrend.session import ensure_checkpoint_dir
from revtrend.sources.tables import read_table, table_path

BITS_PER_KEY = 16
PROBES = 4
#: A filter up to this many blocks, 16 bytes each as rows, goes to every task; a larger one is joined.
BROADCAST_BLOCKS = 2_000_000

#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"^(?:utm_[^=]*|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid|_ga|ref_src)(?:=|$)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, start of the path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """The query's parameters in code-point order, without those of ``TRACKING`` and empty ones; else empty."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    return F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page: without ``www.``, ``.html``, a last ``/``, tracking
    parameters and fragment, and with the other parameters in order."""
    host, path = F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"(\.html|/)$", "")
    return F.concat(F.lit("="), host, path, query_of(url))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of a key within its block."""
    bits = F.lit(0).cast("long")
    for probe in range(PROBES):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(F.xxhash64(key, F.lit("bits")), 6 * probe), F.lit(64)).cast("int")))
    return bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """``block, word``: the blocks of a Bloom filter over ``keys(key)`` that have any bit set."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))


def listed_keys(candidates: DataFrame, table: DataFrame) -> DataFrame:
    """``candidates`` joined to ``table`` on ``key``: first the Bloom filter, then the exact keys."""
    blocks = max(1, -(-table.count() * BITS_PER_KEY // 64))
    bloom = bloom_filter(table, blocks)
    probed = candidates.withColumn("block", _block(F.col("key"), blocks)).withColumn("bits", _bits(F.col("key")))
    possible = probed.join(F.broadcast(bloom), "block") if blocks <= BROADCAST_BLOCKS else spread_join(probed, bloom, "block")
    possible = possible.where(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits")).select(*candidates.columns)
    return spread_join(possible, table, "key")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the path starts with the
    rule's; of several the longest decides, and ``rule`` names it. Where none fits, the verdict is
    ``block`` if the canonical address is in ``listed(key, first_page)`` with another first page, else
    ``allow``. A null address has an empty host and path and is allowed. Repeated rows each get
    a row; other columns are ignored; no rows give no rows.
    """
    ensure_checkpoint_dir(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    named = rules.select(F.concat("host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict", F.lit(None).cast("long").alias("first_page"), "host", "path")
    # How many labels and path characters rules have: the only keys of an address that can be one.
    shapes = named.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    table = named.drop("host", "path").unionByName(
        listed.select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"), F.col("first_page").cast("long"))
    ).checkpoint()
    urls = pages.where(F.col("url").isNotNull()).select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keys = [canonical(F.col("url"))]
    for shape in shapes:
        domain = F.substring_index("host", ".", -shape["labels"])
        enough = (F.size(F.split("host", r"\.")) >= shape["labels"]) & (F.length("path") >= shape["length"])
        keys.append(F.when(enough, F.concat(domain, F.substring("path", 1, shape["length"]))))
    candidates = urls.select("url", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    found = listed_keys(candidates, table).groupBy("url").agg(
        F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict"))).alias("ruled"),
        F.max("first_page").alias("first_page"),
    )
    repeat = F.coalesce(F.col("first_page") != F.col("page_id"), F.lit(False))
    return spread_join(pages, found, "url", "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(repeat, "block").otherwise("allow")).alias("verdict"),
    )


def repeated_addresses(pages: DataFrame) -> DataFrame:
    """``key, first_page`` of the canonical addresses that several pages have, under any spelling."""
    url = F.col("url").cast("string")
    keys = pages.where(url.isNotNull()).select(canonical(url).alias("key"), "page_id")
    return keys.groupBy("key").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page: the rules first, then only the first page of each repeated address passes."""
    pages = read_table(spark, table_path(data_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark, pages, rules, repeated_addresses(pages))
