"""Filter URLs by rules and, where no rule speaks, by the reputation of their host.

Labelled pages are counted per host. A host with few pages says little by itself, so its share of bad
pages is drawn towards that of its registered domain, the domain's towards that of its suffix, and the
suffix's towards the share of all pages. How strongly is read off the data: the more the groups of a
level differ beyond chance, the weaker the pull (a beta-binomial prior fitted by moments). A host is
blocked when even the lower bound of its share is above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import broadcast_if_small, saved

MAX_BAD_SHARE = 0.5
DEVIATIONS = 2.0  # of the posterior, between its mean and the bound
_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")  # of countries, as in co.uk


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The suffix and the name before it, without port and user; a numeric address is its own domain."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    country = rf"(?:{'|'.join(_SECOND_LEVEL)})\.[a-z]{{2}}"
    found = F.regexp_extract(name, rf"([^.]+\.(?:{country}|[^.]+))$", 1)
    return F.when(name.rlike(r"^[\d.]+$|^\[") | (found == ""), name).otherwise(found)


def domain_suffix(domain: Column) -> Column:
    """The public part of a registered domain: ``org``, ``co.uk``."""
    return F.when(domain.rlike(r"^[\d.]+$|^\["), domain).otherwise(F.regexp_replace(domain, r"^[^.]+\.", ""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the (verdict, ``host/path``) ``rules`` that fits, and its verdict; null without one.

    A rule fits its host and all hosts below it when the path starts with the rule's. Of equally long
    rules the one with the longer host wins.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for answer, rule in sorted(set(rules), key=lambda r: (len(r[1]), r[1].find("/"), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        text, verdict = F.when(fits, F.lit(rule)).otherwise(text), F.when(fits, F.lit(answer)).otherwise(verdict)
    return text, verdict


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Add the posterior's parameters ``a`` and ``b`` to rows with counts ``n`` and ``bad``.

    ``prior`` is the mean that a group is drawn to. Only the two sums that give the prior's strength
    reach the driver.
    """
    groups = groups.withColumn("_m", prior)
    spread = F.col("_m") * (1 - F.col("_m"))
    chance = F.sum(F.col("n") * spread)
    found, most = groups.agg(F.sum((F.col("bad") - F.col("n") * F.col("_m")) ** 2) - chance,
                             F.sum(F.col("n") * (F.col("n") - 1.0) * spread)).first()
    likeness = min(max((found or 0.0) / most, 0.001), 0.999) if most else 0.001
    strength = 1 / likeness - 1
    return groups.withColumns({"a": F.col("bad") + strength * F.col("_m"),
                               "b": F.col("n") - F.col("bad") + strength * (1 - F.col("_m"))}).drop("_m")


def host_reputation(outcomes: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Rows of (host, n, bad, bad_share, lower) from labelled pages (host, bad).

    ``bad`` is boolean; rows where it is null are not counted, and a null host counts as the empty one.
    ``bad_share`` is the posterior mean and ``lower`` lies ``deviations`` of its standard deviations below.
    """
    known = outcomes.where("bad is not null").select(F.coalesce("host", F.lit("")).alias("host"), F.col("bad").cast("long"))
    hosts = (known.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
             .withColumn("domain", registered_domain(F.col("host"))))
    hosts = saved(hosts.withColumn("suffix", domain_suffix(F.col("domain"))), "host-outcomes")
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = saved(total(hosts, "domain", "suffix"), "domain-outcomes")
    suffixes = total(domains, "suffix")
    n, bad = domains.agg(F.sum("n"), F.sum("bad")).first()
    mean = F.col("a") / (F.col("a") + F.col("b"))
    priors = saved(_shrunk(suffixes, F.lit(bad / n if n else 0.0)).select("suffix", mean.alias("prior")), "suffix-reputation")
    domains = domains.join(broadcast_if_small(priors), "suffix")
    priors = saved(_shrunk(domains, F.col("prior")).select("domain", mean.alias("prior")), "domain-reputation")
    hosts = _shrunk(hosts.join(broadcast_if_small(priors), "domain"), F.col("prior"))
    size = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (size * size * (size + 1)))
    return hosts.select("host", "n", "bad", mean.alias("bad_share"), (mean - deviations * deviation).alias("lower"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``), one row per row.

    The longest fitting rule decides. Pages that no rule knows are judged by their host: its pages
    that a rule blocks count as bad, all others as good. A null url, or one without ``://``, has an
    empty host and path and fits no rule. Columns of ``pages`` with an added one's name are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in added]
    places = pages.withColumns({"_host": url_host(F.col("url")), "_path": url_path(F.col("url"))})
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    judged = places.select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("rule"), verdict.alias("_rule"))
    outcomes = judged.select("host", F.coalesce(F.col("_rule") == "block", F.lit(False)).alias("bad"))
    bad_hosts = saved(host_reputation(outcomes).where(F.col("lower") > max_bad_share)
                      .select(F.col("host").alias("_bad_host")), "blocked-hosts")
    # Only pages without a rule look for their host, so one that rules block whole does not fill a task.
    asked = F.when(F.col("_rule").isNull(), F.col("host"))
    return (judged.join(broadcast_if_small(bad_hosts), asked == F.col("_bad_host"), "left")
            .withColumn("verdict", F.coalesce("_rule", F.when(F.col("_bad_host").isNotNull(), "block").otherwise("allow")))
            .select(*kept, *added))
