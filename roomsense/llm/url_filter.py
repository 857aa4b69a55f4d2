"""URL filtering by rules, and by trust and distrust spread over links between hosts.

A rule names a host with all its subdomains and the start of a path; the longest rule that
fits a url decides it.  Pages without a rule are decided by their host: trust starts at hosts
with allowed pages and follows links forwards (personalised PageRank); distrust starts at
hosts with blocked pages and follows links backwards, since a site answers for what it links
to.  A host is blocked if its distrust passes a threshold and exceeds its trust.

Distrust is weighted by the share of a host's own links that lead to a host, which is what a
random walk from it meets.  So a host whose links all lead to a blocked one is blocked, however
many others link there too, and one that links mostly elsewhere is not; distrust fades with
every link on the way.

Links within a host say nothing about it and are left out.

Defined results: a null url, or one without ``://``, has an empty host and path; hosts that
neither trust nor distrust reaches are allowed; repeated rows are judged alike.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, stored

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Share of a host's score that follows its links in each round.
DAMPING = 0.85
ROUNDS = 10
#: Distrust above which a host is blocked: what a host keeps if half its pages are blocked.
BLOCKED_FROM = (1 - DAMPING) / 2
#: Scores that spread over links, and the verdict whose share of a host's pages they start from.
KINDS = {"trust": "allow", "distrust": "block"}
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null; of equally long ones the first in order."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def host_flows(pages: DataFrame) -> DataFrame:
    """Shares (kind, source, target, share) of a host's score that its links pass on."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("linked"))
    links = links.select("host", lower_ascii(F.col("linked")).alias("linked")).groupBy("host", "linked").count()
    links = links.where("host != linked").withColumnRenamed("count", "links")
    totals = links.groupBy("host").agg(F.sum("links").alias("total"))
    share = F.col("links") / F.col("total")
    # Trust goes where a host links to; distrust comes back by the same share.
    return links.join(totals, "host").select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(source).alias("source"), F.col(target).alias("target"), share.alias("share"))
        for kind, source, target in (("trust", "host", "linked"), ("distrust", "linked", "host"))])))


def spread(seeds: DataFrame, flows: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Scores (kind, host, score) after ``rounds`` of passing on; seeds have the same columns."""
    start = seeds.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
    scores = start
    for number in range(1, rounds + 1):
        passed = (flows.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
                  .select("kind", F.col("target").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score")))
        scores = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if number % 5 == 0:
            scores = stored(scores, "url_filter")
    return scores


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, trust, distrust) for every page."""
    rules = RULES if rules is None else rules
    pages = pages.select(
        "page_id", "html", F.coalesce(lower_ascii(F.regexp_extract("url", URL, 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", URL, 2), F.lit("")).alias("path"))
    ruled = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                         F.lit(None).cast("string"))
    ruled = ruled.withColumn("by_rule", by_rule)
    shares = ruled.groupBy("host").agg(*[
        (F.count(F.when(F.col("by_rule") == verdict, 1)) / F.count("*")).alias(kind)
        for kind, verdict in KINDS.items()])
    seeds = shares.select("host", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("score")) for kind in KINDS])))
    seeds = stored(seeds.where("score > 0"), "url_filter")
    scores = spread(seeds, stored(host_flows(pages), "url_filter"))
    hosts = scores.groupBy("host").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in KINDS])
    judged = ruled.drop("html").join(hosts, "host", "left").fillna(0.0, [*KINDS])
    blocked = (F.col("distrust") > BLOCKED_FROM) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("by_rule", F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page."""
    return judge_urls(read_corpus(spark, data_dir, "pages"))
