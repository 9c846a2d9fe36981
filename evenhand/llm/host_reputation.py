"""URL filtering by rules and by empirical-Bayes host reputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.common import stored, with_small

#: Second-level labels under which registries of two-letter country suffixes sell names (``name.co.uk``).
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII capitals lowered; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_suffix(host: Column) -> Column:
    """The public suffix: the last label, or two under a country registry's usual second-level labels."""
    two = F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}})$", 1)
    return F.when(two != "", two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix with the label before it, or the whole host when there is none."""
    labels = F.size(F.split(url_suffix(host), r"\."))
    return F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule of (verdict, host, path) as struct(rule, verdict), else null.

    A rule fits its own host and all subdomains when the url's path starts with the rule's path.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                        F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _prior(rows: DataFrame, parent: str | None, good: str, n: str) -> DataFrame:
    """Beta prior strength per parent by the method of moments over its children's good shares.

    Null for a parent with one child, which shows no spread.
    """
    keys = [parent] if parent else []
    share = F.col(good) / F.col(n)
    moments = rows.groupBy(*keys).agg(
        F.sum(good).alias("_g"), F.sum(n).alias("_n"), F.count(F.lit(1)).alias("_k"),
        F.sum(F.col(n) * share * share).alias("_s2"), F.sum(F.col(n) * F.col(n)).alias("_n2"))
    mean = F.col("_g") / F.col("_n")
    spread = F.col("_s2") - F.col("_n") * mean * mean
    # Between-children variance: what the shares vary beyond what their counts explain.
    within = mean * (1 - mean)
    room = F.col("_n") - F.col("_n2") / F.col("_n")
    between = F.when(room > 0, (spread - (F.col("_k") - 1) * within) / room)
    strength = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), within / between - 1)))
    return moments.select(*keys, F.when(F.col("_k") > 1, F.coalesce(strength, F.lit(1000.0))).alias("_strength"))


def host_reputation(outcomes: DataFrame, host_col: str = "host", good_col: str = "good",
                    z: float = 1.645) -> DataFrame:
    """Per labelled host: ``labelled``, ``good``, ``reputation`` and its upper and lower bound.

    ``outcomes`` has one row per labelled page, ``good`` 1 or 0; rows with a null are left out. Shares are
    shrunk from the top: the pooled share is the prior mean of each suffix, a suffix's posterior mean that of
    its registered domains, a domain's that of its hosts. How strongly is a beta prior's strength, estimated
    at each level from how much the children's shares vary beyond chance. An only child has its parent's prior
    instead, in mean and strength, so that its pages count once. The bounds are ``z`` posterior
    standard deviations away. Counting comes first, so a host with a third of all pages is one row per task.
    """
    hosts = (outcomes.where(F.col(good_col).isNotNull() & F.col(host_col).isNotNull())
             .groupBy(F.col(host_col).alias("host"))
             .agg(F.sum(F.col(good_col).cast("double")).alias("good"), F.count(F.lit(1)).cast("double").alias("labelled"))
             .withColumns({"domain": registered_domain(F.col("host")), "suffix": url_suffix(F.col("host"))}))
    hosts = stored(hosts, "labelled_hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("d_good"), F.sum("labelled").alias("d_n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("d_good").alias("s_good"), F.sum("d_n").alias("s_n"))
    total = suffixes.agg(F.sum("s_good").alias("good"), F.sum("s_n").alias("n")).first()
    top = _prior(suffixes, None, "s_good", "s_n").first()
    pooled = total["good"] / total["n"] if total["n"] else 0.0
    prior = float(top["_strength"] or 1.0)
    mid = _prior(domains, "suffix", "d_good", "d_n").withColumnRenamed("_strength", "d_prior")
    low = _prior(hosts, "domain", "good", "labelled").withColumnRenamed("_strength", "h_prior")
    share = suffixes.select("suffix", ((F.col("s_good") + prior * pooled) / (F.col("s_n") + prior)).alias("s_share"))
    domain_share = (domains.join(share, "suffix").join(mid, "suffix")
                    .withColumns({"d_mean": F.when(F.col("d_prior").isNull(), pooled).otherwise(F.col("s_share")),
                                  "d_prior": F.coalesce("d_prior", F.lit(prior))})
                    .withColumn("d_share", (F.col("d_good") + F.col("d_prior") * F.col("d_mean"))
                                / (F.col("d_n") + F.col("d_prior"))).select("domain", "d_share", "d_mean", "d_prior"))
    strength = F.coalesce("h_prior", "d_prior")
    weight = F.col("labelled") + strength
    mean = (F.col("good") + strength * F.when(F.col("h_prior").isNull(), F.col("d_mean")).otherwise(F.col("d_share"))) / weight
    deviation = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("_weight") + 1))
    return (hosts.join(domain_share, "domain").join(low, "domain")
            .withColumns({"reputation": mean, "_weight": weight})
            .select("host", F.col("labelled").cast("long").alias("labelled"), F.col("good").cast("long").alias("good"),
                    "reputation", F.greatest(F.lit(0.0), F.col("reputation") - z * deviation).alias("lower"),
                    F.least(F.lit(1.0), F.col("reputation") + z * deviation).alias("upper")))


def judge_urls(urls: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = (),
               url_col: str = "url", least_share: float = 0.5) -> DataFrame:
    """The rows of ``urls`` as ``row`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's figures.

    A fitting rule decides. Otherwise a host is blocked when even the upper bound of its good share is below
    ``least_share``; a host without labelled pages is allowed. A null url or one without ``://`` has an empty
    host and path, which no rule and no label fits, and is allowed.
    """
    reputation = stored(host_reputation(outcomes), "host_reputation")
    parts = (urls.select(F.struct("*").alias("row"), F.col(url_col).alias("_url"))
             .select("row", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path")))
    rule = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = with_small(rule, reputation, ["host"], "left")
    own = F.when(F.col("upper") < least_share, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("row", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "reputation", "upper", "labelled")
