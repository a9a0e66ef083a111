"""URL filter: rules for hosts and paths, and trust that spreads over the links between hosts.

Where no rule fits a url, its host decides. Trust starts at hosts with allowed pages
and follows links, as in personalised PageRank. Distrust starts at hosts that a rule
blocks as a whole and follows links backwards: who links to blocked hosts is suspect.
A host is blocked when its distrust exceeds both a threshold and its trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The start of each link's target, up to the end of its host if it names one.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>/?#]*|[^\s"'<>]*)"""


@dataclass(frozen=True)
class Rule:
    """Fits the host and its subdomains where the url's path starts with path."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", False),
    Rule("example.net", "/en/", True),
    Rule("example.com", "/de/", False),
    Rule("org", "/fr/", True),
)


@dataclass(frozen=True)
class Spread:
    """Share of a host's score that follows its links, the distrust from which a host is blocked, as a share of what a
    host blocked by a rule has of its own, and the total change of all scores in a step, as a share of that distrust,
    under which they are final."""

    follow: float = 0.85
    threshold: float = 0.5
    settled: float = 0.001


def url_host(url: Column) -> Column:
    """Between the first :// and the next /, ?, # or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct(name, allow), or null. For short rule lists."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def judged_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, spread: Spread = Spread()) -> DataFrame:
    """page_id, host, path, rule, verdict, and the host's trust and distrust, for each row of pages (page_id, url, html).

    A null url, or one without ://, has an empty host and path; no rule fits it, and it
    is allowed unless pages without a host link to blocked hosts. Null pages have no
    links. Repeated rows stay. Other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    placed = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    scores = stored(_host_scores(placed, rules, spread), "host-scores")
    return (
        placed.drop("html").join(scores, "host", "left")
        .select(
            "page_id", "host", "path", F.col("fit.name").alias("rule"),
            F.when(F.coalesce("fit.allow", ~F.col("blocked"), F.lit(True)), "allow").otherwise("block").alias("verdict"),
            "trust", "distrust",
        )
    )


def _host_scores(placed: DataFrame, rules: tuple[Rule, ...], spread: Spread) -> DataFrame:
    """host, trust, distrust and blocked for every host that has or is linked from a page."""
    target = F.regexp_extract(F.col("link"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    links = placed.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    links = links.select(F.col("host").alias("from"), F.translate(target, _UPPER, _LOWER).alias("to"))
    links = links.withColumn("to", F.when(F.col("to") == "", F.col("from")).otherwise(F.col("to")))
    links = stored(links.groupBy("from", "to").agg(F.count("*").alias("n")), "host-links")

    whole = fitting_rule(F.col("host"), F.lit("/"), rules)
    hosts = placed.groupBy("host").agg(F.count_if("fit.allow").alias("allowed"))
    hosts = hosts.unionByName(links.select(F.col("to").alias("host"), F.lit(0).cast("long").alias("allowed")))
    hosts = hosts.groupBy("host").agg(F.sum("allowed").alias("allowed"))
    hosts = stored(
        hosts.select("host", F.sign("allowed").alias("good"), F.when(~whole["allow"], 1.0).otherwise(0.0).alias("bad")), "hosts"
    )
    total = hosts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    good, bad = (F.col(c) / F.lit(max(total[c] or 0.0, 1.0)) for c in ("good", "bad"))
    seeds = hosts.select("host", good.alias("trust0"), bad.alias("distrust0"))

    # Shares of what leaves a host along its links, and along the links to it.
    out = links.groupBy("from").agg(F.sum("n").alias("all_out"))
    back = links.groupBy("to").agg(F.sum("n").alias("all_in"))
    shares = links.join(out, "from").join(back, "to")
    none = F.lit(0.0)
    steps = shares.select(F.col("from").alias("host"), F.col("to").alias("next"), (F.col("n") / F.col("all_out")).alias("with_trust"), none.alias("with_distrust"))
    steps = steps.union(shares.select("to", "from", none, F.col("n") / F.col("all_in")))
    steps = stored(steps.groupBy("host", "next").agg(F.sum("with_trust").alias("with_trust"), F.sum("with_distrust").alias("with_distrust")), "host-steps")

    least = spread.threshold * (1 - spread.follow) / max(total["bad"] or 0.0, 1.0)
    moved = lambda seed, score: (1 - spread.follow) * F.col(seed) + spread.follow * F.coalesce(score, F.lit(0.0))
    scores, change = seeds.select("host", F.col("trust0").alias("trust"), F.col("distrust0").alias("distrust")), None
    # Each step leaves at most the share `follow` of the change before it.
    while change is None or change > spread.settled * least:
        for _ in range(4):
            before = scores
            arriving = scores.join(steps, "host").groupBy(F.col("next").alias("host")).agg(
                F.sum(F.col("trust") * F.col("with_trust")).alias("t"), F.sum(F.col("distrust") * F.col("with_distrust")).alias("d")
            )
            scores = seeds.join(arriving, "host", "left").select("host", moved("trust0", "t").alias("trust"), moved("distrust0", "d").alias("distrust"))
        last = before.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        scores = stored(scores.join(last, "host").withColumn("change", F.abs(F.col("trust") - F.col("t")) + F.abs(F.col("distrust") - F.col("d"))).drop("t", "d"), "host-steps-done")
        change = scores.agg(F.sum("change")).first()[0] or 0.0
        scores = scores.drop("change")
    return scores.withColumn("blocked", (F.col("distrust") > least) & (F.col("distrust") > F.col("trust")))
