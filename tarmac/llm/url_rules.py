"""URL rules by a sort-merge range join.

A rule names a host and the start of a path; it fits that host and its
subdomains. A host written backwards (``net.example.``) followed by the path
is a key whose prefixes are exactly the rules that fit, so a rule covers an
interval of the sorted keys, and intervals are nested or apart. Keys and rules
are sorted together over all tasks; each task sweeps its range once and keeps
the rules that are open at the current key on a stack, the longest on top.
Rules that were opened in an earlier range are found as prefixes of a range's
first key. A URL has one key for its host and one for each parent domain.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import buckets, pages, saved

#: Host, path and verdict of the rules in use.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: What no rule speaks of is allowed.
DEFAULT_VERDICT = "allow"
_URL = r"^.*?://([^/?#]*)([^?#]*)"


def host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, f"(?s){_URL}", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, f"(?s){_URL}", 2), F.lit(""))


def _backwards(name: Column) -> Column:
    """The labels of a host, last first."""
    return F.reverse(F.split(name, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _sweep(rows: pa.Table) -> pa.Table:
    """For each key of the range the longest rule that is its prefix."""
    rows = rows.sort_by([("key", "ascending"), ("url", "ascending")])  # a rule (no url) goes before an equal key
    found, rule, verdict, open_rules = [], [], [], []
    keys, urls = rows.column("key").to_pylist(), rows.column("url").to_pylist()
    rules, verdicts = rows.column("rule").to_pylist(), rows.column("verdict").to_pylist()
    for key, url, own, says in zip(keys, urls, rules, verdicts):
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        if url < 0:
            open_rules.append((key, own, says))
        elif open_rules:
            found.append(url)
            rule.append(open_rules[-1][1])
            verdict.append(open_rules[-1][2])
    return pa.table([pa.array(found, pa.int64()), pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=["url", "rule", "verdict"])


def judge(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT, url: str = "url") -> DataFrame:
    """The columns of ``urls`` with ``host``, ``path``, ``rule`` (host and path of the longest that fits, else null) and ``verdict``.

    ``rules`` has the columns host, path and verdict; of rules for the same
    host and path the smallest verdict counts. A null url or one without
    ``://`` has an empty host and path, which no rule fits. Columns of these
    names in ``urls`` are replaced.
    """
    spark, n = urls.sparkSession, buckets(urls.sparkSession)
    parts = {"host": host(url), "path": path(url), "_row": F.monotonically_increasing_id()}
    base = saved(urls.drop("rule", "verdict").withColumns(parts), "urls")
    labels = _backwards(F.col("host"))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(_key(F.slice(labels, 1, k)), F.col("path")))
    keys = base.where("host != ''").select(F.explode(parents).alias("key"), F.col("_row").alias("url"))
    own = rules.select(F.concat(_key(_backwards(F.lower("host"))), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    own = own.where("key is not null").groupBy("key").agg(F.min("rule").alias("rule"), F.min("verdict").alias("verdict"))
    none = F.lit(None).cast("string")
    events = keys.withColumns({"rule": none, "verdict": none}).unionByName(own.withColumn("url", F.lit(-1).cast("long")))
    # the url's number in the order splits a key that many urls share
    ranged = saved(events.repartitionByRange(n, "key", "url").withColumn("range", F.spark_partition_id()), "ranges")
    first = ranged.groupBy("range").agg(F.min("key").alias("key"))
    prefixes = first.select("range", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda k: F.substring("key", F.lit(1), k))).alias("key"))
    opened = own.join(prefixes, "key").withColumn("url", F.lit(-1).cast("long"))
    matched = ranged.unionByName(opened).groupBy("range").applyInArrow(_sweep, "url long, rule string, verdict string")
    longest = matched.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("_best"))
    judged = base.join(longest.withColumnRenamed("url", "_row"), "_row", "left")
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_row", "_best")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(pages(spark, data_dir).select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
