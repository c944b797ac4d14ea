"""Filter pages by rules on their urls and by the reputation of their hosts.

A host's reputation is the share of bad pages one must expect from it.  Few hosts have
enough judged pages to tell by themselves, so judgements are shrunk step by step:
the corpus sets the prior for a suffix (``com``), the suffix that for a registered
domain, and the domain that for a host, each as a beta distribution.  How many pages a
prior counts for is estimated from the judgements: many where the hosts of a domain
(domains of a suffix, suffixes) are alike, few where they differ.  A page counts once:
what a suffix says of a domain leaves the domain's own pages out, and so on.  A host is
blocked only if its bad share is high with certainty, that is if even the lower bound of
its posterior exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Judged pages that a prior counts for where nothing can be compared, and the least and most that an estimate may say.
STRENGTH, STRENGTH_RANGE = 10.0, (1.0, 1000.0)
#: Standard deviations below the mean at which the posterior is bounded, and the bad share it may reach.
CERTAINTY, MAX_BAD = 1.64, 0.5
#: Second-level labels under which domains are registered, as in ``co.uk``.
REGISTRIES = ("ac", "co", "com", "edu", "gov", "net", "org")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is a verdict and a host with a path, such as ``("block", "example.com/en/")``.
    It fits its host and all subdomains if the path begins with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def host_levels(host: Column) -> tuple[Column, Column]:
    """The suffix and the registered domain of a host."""
    labels = F.split(host, r"\.")
    last, second = F.get(F.reverse(labels), F.lit(0)), F.get(F.reverse(labels), F.lit(1))
    long = second.isin(*REGISTRIES) & (F.length(last) == 2)
    suffix = F.when(long, F.concat_ws(".", second, last)).otherwise(last)
    return suffix, F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrunk(bad: Column, judged: Column, prior: Column, strength: float) -> Column:
    """The expected bad share after ``judged`` pages of which ``bad`` were bad."""
    return (bad + strength * prior) / (judged + strength)


def _variation(groups: DataFrame, name: str, *within: str) -> DataFrame:
    """One row with how much the groups' bad shares vary within their parents.

    ``found`` is the sum of squares between groups, ``alike`` what chance alone would give
    if all groups of a parent had one share, and ``apart`` if every group were all good or
    all bad.
    """
    bad, judged = F.col(f"{name}_bad"), F.col(f"{name}_judged")
    parents = groups.where(judged > 0).groupBy(*within).agg(
        F.sum(bad).alias("bad"), F.sum(judged).alias("judged"), F.count("*").alias("groups"),
        F.sum(judged.cast("double") * judged).alias("squares"), F.sum(bad.cast("double") * bad / judged).alias("bad_squares"),
    )
    share = F.col("bad") / F.col("judged")
    return parents.agg(
        F.lit(name).alias("level"),
        F.sum(F.col("bad_squares") - share * F.col("bad")).alias("found"),
        F.sum(share * (1 - share) * (F.col("groups") - 1)).alias("alike"),
        F.sum(share * (1 - share) * (F.col("judged") - F.col("squares") / F.col("judged"))).alias("apart"),
    )


def prior_strength(found: float | None, alike: float | None, apart: float | None) -> float:
    """Pages that a prior counts for, by the moments of the beta-binomial distribution."""
    if not apart or apart <= alike:
        return STRENGTH
    least, most = STRENGTH_RANGE
    correlation = (found - alike) / (apart - alike)
    return 1 / min(max(correlation, 1 / (most + 1)), 1 / (least + 1)) - 1


def host_reputation(judged: DataFrame) -> DataFrame:
    """Per host the mean and the lower bound of its bad share, from rows ``host, bad`` (0, 1 or null).

    A host that has only nulls is not judged yet and gets what its domain lets one expect.
    """
    suffix, domain = host_levels(F.col("host"))
    hosts = judged.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.count("bad").alias("host_judged"))
    hosts = hosts.fillna(0, ["host_bad"]).withColumn("suffix", suffix).withColumn("domain", domain)
    domains = hosts.groupBy("suffix", "domain").agg(
        F.sum("host_bad").alias("domain_bad"), F.sum("host_judged").alias("domain_judged")
    )
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_bad").alias("suffix_bad"), F.sum("domain_judged").alias("suffix_judged"))
    levels = _variation(hosts, "host", "domain").union(_variation(domains, "domain", "suffix")).union(_variation(suffixes, "suffix"))
    strength = {r.level: prior_strength(r.found, r.alike, r.apart) for r in levels.collect()}
    total = suffixes.agg(F.sum("suffix_bad"), F.sum("suffix_judged")).first()
    overall = F.lit(((total[0] or 0) + 1) / ((total[1] or 0) + 2))

    def others(parent: str, child: str, prior: Column) -> Column:
        """What the parent's pages outside one child let one expect of the child."""
        bad, judged = (F.col(f"{parent}_{c}") - F.col(f"{child}_{c}") for c in ("bad", "judged"))
        return _shrunk(bad, judged, prior, strength[parent])

    domains = domains.join(suffixes, "suffix").withColumn("domain_prior", others("suffix", "domain", overall))
    hosts = hosts.join(domains.drop("suffix"), "domain").withColumn("host_prior", others("domain", "host", F.col("domain_prior")))
    mean = _shrunk(F.col("host_bad"), F.col("host_judged"), F.col("host_prior"), strength["host"])
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("host_judged") + strength["host"] + 1))
    hosts = hosts.withColumn("mean", mean).withColumn("bound", F.greatest(F.col("mean") - CERTAINTY * spread, F.lit(0.0)))
    return hosts.select("host", "mean", "bound")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict, bad_share, bad_share_bound``.

    ``outcomes`` has the judged pages: ``url`` and ``bad``, 0 or 1.  Where no rule fits,
    the host's reputation decides, which without judged pages is what its domain lets
    one expect; pages without a host are allowed.  Null urls have an empty host and
    path.  Repeated rows stay; other columns are left out.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = outcomes.select(split_url(F.col("url"))[0].alias("host"), "bad")
    hosts = judged.union(pages.select("host", F.lit(None).cast("int"))).where("host != ''")
    pages = pages.join(host_reputation(hosts), "host", "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    earned = F.when(F.col("bound") > MAX_BAD, "block").otherwise("allow")
    return pages.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, earned).alias("verdict"),
        F.col("mean").alias("bad_share"), F.col("bound").alias("bad_share_bound"),
    )
