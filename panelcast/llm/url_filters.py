"""URL filters: judge pages by allow and block rules for hosts and paths.

A host is written with its labels in reverse, so that a rule's host and all its subdomains form one
interval of keys, and intervals are nested or apart. Rules and pages are sorted together by key, and
a sweep over them keeps the rules whose interval holds the current key on a stack.

Sample keys cut the pages into ranges, one per task. A rule goes to every range that its interval
touches; a key shared by very many pages is cut further by a hash of the page.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import table

RANGE_ROWS = 250_000
SAMPLES_PER_RANGE = 60
#: Ends every label in a key; it sorts below all characters of host names.
MARK = "\x01"
AFTER = chr(0x10FFFF)

#: (host, path, verdict) of the bundled rules.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A-Z lower-cased, else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), MARK), F.lit(MARK))


def _cuts(pages: DataFrame, n_rows: int, ranges: int) -> list[tuple[str, int]]:
    """Sorted (key, hash) pairs that cut the pages into about equal ranges; a bounded sample decides."""
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(1, n_rows))
    chosen = pages.filter(F.pmod(F.xxhash64("salt"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = sorted((r.key, r.salt) for r in chosen.select("key", "salt").collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _deal(cuts: list[tuple[str, int]]):
    """Number the range of each page, and all ranges that a rule's interval touches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, salt = batch.column("key").to_pylist(), batch.column("salt").to_pylist()
            ranges = [[bisect_right(cuts, (k, s))] if s is not None else
                      list(range(bisect_left(cuts, (k,)), bisect_left(cuts, (k + AFTER,)) + 1)) for k, s in zip(key, salt)]
            yield batch.append_column("ranges", pa.array(ranges, pa.list_(pa.int32())))
    return run


class ActiveRules:
    """The rules whose interval of keys holds the current key, outermost first."""

    def __init__(self):
        self.stack: list[tuple[str, str, dict[str, str]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, host, {}))
        paths = self.stack[-1][2]
        paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict

    def judge(self, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits the path, and its verdict; of equally long ones, the longer host's."""
        best = (-1, None, None)
        for _, host, paths in reversed(self.stack):
            for size in sorted({len(p) for p in paths if len(p) <= len(path)}, reverse=True):
                if path[:size] in paths:
                    if len(host) + size > best[0]:
                        best = (len(host) + size, host + path[:size], paths[path[:size]])
                    break
        return best[1:]


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, current = ActiveRules(), None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("range", "key", "host", "path", "rule_verdict")]
            pages, found = [], []
            for i, (part, key, host, path, verdict) in enumerate(zip(*columns)):
                if part != current:
                    active, current = ActiveRules(), part
                active.move_to(key)
                if verdict is not None:
                    active.add(key, host, path, verdict)
                else:
                    pages.append(i)
                    found.append(active.judge(path))
            chosen = batch.take(pa.array(pages, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("row"), chosen.column("host"), chosen.column("path"),
                 pa.array([r for r, _ in found], pa.string()), pa.array([v or default for _, v in found], pa.string())],
                ["row", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               keep: list[str] | None = None) -> DataFrame:
    """Find the longest rule for each page's URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where the
    URL's path starts with the rule's. Returns the page's columns in ``row`` with ``host``, ``path``,
    ``rule`` (host and path, null if none fits) and ``verdict``, which is ``default`` without a rule.
    Null URLs and those without ``://`` have an empty host and path. Of equal rules with different
    verdicts, block wins. Rules without a host or verdict are left out, a missing path fits all.
    """
    spark = pages.sparkSession
    names = pages.columns if keep is None else keep
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), url_host(F.col(f"`{url}`")).alias("host"),
                        url_path(F.col(f"`{url}`")).alias("path"))
    rows = rows.select("row", "host", "path", host_key(F.col("host")).alias("key"), F.xxhash64("row", "path").alias("salt"))
    n_rows = pages.count()
    ranges = max(-(-n_rows // RANGE_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    listed = rules.filter("host is not null and verdict is not null").select(
        F.lit(None).cast(rows.schema["row"].dataType).alias("row"), F.lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), host_key(F.lower("host")).alias("key"),
        F.lit(None).cast("long").alias("salt"), F.col("verdict").alias("rule_verdict"))
    both = listed.unionByName(rows.withColumn("rule_verdict", F.lit(None).cast("string")))
    dealt = both.mapInArrow(_deal(_cuts(rows, n_rows, ranges)), T.StructType(
        [*both.schema.fields, T.StructField("ranges", T.ArrayType(T.IntegerType()))]))
    dealt = dealt.select("row", "host", "path", "key", "rule_verdict", F.explode("ranges").alias("range"))
    dealt = dealt.repartitionById(ranges, "range").sortWithinPartitions("range", "key", F.col("rule_verdict").isNull())
    out = T.StructType([rows.schema["row"], *[T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]])
    return dealt.mapInArrow(_sweep(default), out)


def judged_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per page: host and path of its URL, the rule that decides and the verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, table_dir, "pages"), rules, keep=["page_id"]).select(
        "row.page_id", "host", "path", "rule", "verdict")
