"""URL filtering by hand-written rules and, where none applies, by mined associations.

URLs that the hand-written rules decide serve as labelled examples. FP-growth finds which
combinations of URL parts go with which verdict; combinations that are frequent and
reliable enough become rules, found for other URLs through an index by their rarest part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.workspace import Workspace, read

ALLOW, BLOCK = "allow", "block"
#: Share and number of labelled URLs that a combination must occur in, and the share of those
#: that must have its verdict.
SUPPORT, LEAST, CONFIDENCE = 0.001, 5, 0.8
#: Parts of a URL that are combined with each other. Longer URLs are cut into runs of so many.
RUN = 10


@dataclass(frozen=True)
class Rule:
    """A verdict on all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host of a URL, with A-Z in lower case, and its path. Both are empty if the URL is
    null or has no ``://``."""
    start = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def url_parts(url: str, host: str, path: str) -> Column:
    """The different labels of the host, segments of the path and parameters of the query."""
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^?#]*\?([^#]*)", 1)

    def marked(kind: str, parts: Column) -> Column:
        full = F.filter(parts, lambda part: part != "")
        return F.transform(full, lambda part: F.concat(F.lit(f"{kind} "), part))

    hosts, segments = F.split(host, r"\."), F.split(path, "[/.]")
    parts = F.concat(marked("host", hosts), marked("path", segments), marked("query", F.split(query, "&")))
    return F.array_distinct(parts)


def matching_rule(host: str, path: str, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or null. ``rules`` is a short list."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), len(rule.host))):
        fits = (F.col(host) == rule.host) | F.endswith(F.col(host), F.lit(f".{rule.host}"))
        fits &= F.startswith(F.col(path), F.lit(rule.path))
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def mine_rules(
    labelled: DataFrame, support: float = SUPPORT, least: int = LEAST, confidence: float = CONFIDENCE
) -> DataFrame:
    """``parts``, ``learned`` (a verdict), ``confidence`` and ``support`` of every combination
    that tells the verdict, from ``labelled`` (parts, verdict).

    A combination holds at most ``RUN`` parts that follow each other in the URL, so long URLs
    with many common parts do not multiply. There are no rules without labelled URLs.
    """
    schema = "parts array<string>, learned string, confidence double, support double"
    starts = F.sequence(F.lit(1), F.greatest(F.size("parts"), F.lit(1)), F.lit(RUN))
    runs = labelled.select(
        F.explode(F.transform(starts, lambda at: F.slice("parts", at, RUN))).alias("run"),
        F.concat(F.lit("verdict "), "verdict").alias("verdict"),
    )
    number = runs.count()
    if not number:
        return labelled.sparkSession.createDataFrame([], schema)
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, max(support, least / number)), minConfidence=confidence)
    found = growth.fit(runs.select(F.concat("run", F.array("verdict")).alias("items"))).associationRules
    return found.where(F.startswith(F.element_at("consequent", 1), F.lit("verdict "))).select(
        F.col("antecedent").alias("parts"),
        F.substring_index(F.element_at("consequent", 1), " ", -1).alias("learned"),
        "confidence",
        "support",
    )


def apply_rules(urls: DataFrame, rules: DataFrame, frequency: DataFrame) -> DataFrame:
    """``url``, ``learned`` and ``because`` of the ``urls`` (url, parts; every url once) that a
    mined rule fits.

    The most reliable rule decides, then the one with more support. A rule is looked up by its
    rarest part only, by ``frequency`` (part, urls), so common parts lead to few rules.
    """
    rules = rules.withColumn("rule", F.xxhash64("parts", "learned"))
    rarest = (
        rules.select("rule", F.explode("parts").alias("part"))
        .join(frequency, "part", "left")
        .groupBy("rule")
        .agg(F.min_by("part", F.struct("urls", "part")).alias("part"))
    )
    index = rules.join(rarest, "rule").withColumnRenamed("parts", "needed")
    met = urls.select("url", "parts", F.explode("parts").alias("part")).join(index, "part")
    fitting = met.where(F.size(F.array_except("needed", "parts")) == 0)
    best = F.max(F.struct("confidence", "support", "learned", F.array_sort("needed").alias("because"))).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.learned", "best.because")


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = ALLOW) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``because`` of every row of
    ``pages`` (page_id, url).

    Hand-written ``rules`` go first: ``rule`` names the one that decided. Other URLs get the
    verdict of a mined rule, whose URL parts are ``because``, or else ``otherwise``; so do null
    URLs. Repeated rows stay, and other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "urls")
    host, path = host_and_path("url")
    name, verdict = matching_rule("host", "path", rules)
    judged = pages.select("page_id", F.col("url").cast("string").alias("url"))
    judged = judged.withColumns({"host": host, "path": path}).withColumns({"rule": name, "verdict": verdict})
    parts = url_parts("url", "host", "path")
    labelled = judged.where("verdict is not null").select(parts.alias("parts"), "verdict")
    mined = work.keep(mine_rules(labelled))
    others = judged.where("verdict is null and url is not null").select("url", "host", "path").distinct()
    frequency = labelled.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("urls"))
    learned = apply_rules(others.select("url", parts.alias("parts")), mined, frequency)
    decided = F.col("verdict").isNotNull()
    return judged.join(learned, "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "learned", F.lit(otherwise)).alias("verdict"),
        F.when(~decided, F.col("because")).alias("because"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages may be used, by their URL."""
    return judge_urls(read(spark, tables_dir, "pages"), RULES)
