"""Judge URLs by rules and by the reputation of their hosts, in DataFrame operations only.

Labelled pages give each host a count of good and bad outcomes.  Few outcomes
say little, so a host's rate is shrunk towards its registered domain's, that
towards its public suffix's, and that towards the overall rate, each through a
beta prior whose strength is estimated from how much the groups differ.  A host
is blocked when even the lower bound of its posterior bad rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import written

#: A host is blocked when its bad rate is above `LIMIT` with the confidence of
#: `BOUND` standard deviations.
LIMIT, BOUND = 0.5, 1.645
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def registered_domain(host: Column, suffixes: tuple[str, ...] = ()) -> Column:
    """The public suffix and one label before it; the host itself if it has no more."""
    return F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{_suffix(suffixes)}|[^.]*)$", 1)


def public_suffix(host: Column, suffixes: tuple[str, ...] = ()) -> Column:
    """The last label, or one of ``suffixes`` (such as ``co.uk``) that the host ends with."""
    return F.regexp_extract(host, rf"(?:^|\.)({_suffix(suffixes)})$", 1)


def _suffix(suffixes: tuple[str, ...]) -> str:
    return "(?:" + "|".join([*(x.replace(".", r"\.") for x in sorted(suffixes, key=len, reverse=True)), "[^.]+"]) + ")"


def host_bounds(outcomes: DataFrame, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Posterior bad rate of each host: ``host, domain, suffix, rate, bound``.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1), one row per labelled page;
    rows with a NULL in either are left out.  ``bound`` is the rate less
    `BOUND` standard deviations.  A row with a NULL host speaks for hosts
    without outcomes in its domain, and one with a NULL domain too for those
    of its suffix.
    """
    counts = written(
        outcomes.where("host IS NOT NULL AND bad IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").cast("double").alias("n"), F.sum("bad").cast("double").alias("k"))
        .select("host", registered_domain(F.col("host"), suffixes).alias("domain"), public_suffix(F.col("host"), suffixes).alias("suffix"), "n", "k"),
        "host-outcomes",
    )
    total = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    mean = ((total.k or 0.0) + 0.5) / ((total.n or 0.0) + 1.0)
    above = None
    levels = []
    for keys in (["suffix"], ["domain", "suffix"], ["host", "domain", "suffix"]):
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(mean))
        else:
            groups = groups.join(above, keys[1:])
        strength = _strength(groups, mean)
        a, b = F.col("k") + F.col("prior") * strength, F.col("n") - F.col("k") + (1 - F.col("prior")) * strength
        rate = a / (a + b)
        found = groups.select(*keys, rate.alias("rate"), (rate - BOUND * F.sqrt(rate * (1 - rate) / (a + b + 1))).alias("bound"))
        levels.append(found)
        above = found.select(*keys, F.col("rate").alias("prior"))
    suffix, domain, host = levels
    missing = F.lit(None).cast("string")
    return (
        host.select("host", "domain", "suffix", "rate", "bound")
        .union(domain.select(missing, "domain", "suffix", "rate", "bound"))
        .union(suffix.select(missing, missing, "suffix", "rate", "bound"))
    )


def _strength(groups: DataFrame, mean: float) -> float:
    """Outcomes that a group's prior is worth, by the method of moments.

    The spread of the groups' rates around their priors, less what chance
    explains, is the variance of the beta distribution.
    """
    expected = F.col("prior") * (1 - F.col("prior"))
    found = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("prior"), 2)).alias("seen"),
        F.sum(expected).alias("chance"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * expected).alias("most"),
    ).first()
    if not found.n or not found.most:
        return 1.0
    between = max((found.seen - found.chance) / found.n, 1e-4)
    return float(min(max(found.most / found.n / between - 1, 1.0), 1e4))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]] = (), suffixes: tuple[str, ...] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_rate`` for every row of ``pages`` (``page_id, url``).

    ``rules`` are pairs such as ``("example.com/de/", "block")``.  A rule fits
    its host and all subdomains when the path starts with the rule's path; the
    longest that fits decides.  Other pages get ``block`` or ``allow`` by their
    host's reputation; a host without outcomes is judged by its domain's, its
    suffix's or else allowed.  NULL urls and urls without ``://`` have an empty
    host and path and are allowed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    bounds = host_bounds(outcomes, suffixes)
    hosts = urls.select("host").distinct().where("host <> ''")
    hosts = hosts.select("host", registered_domain(F.col("host"), suffixes).alias("domain"), public_suffix(F.col("host"), suffixes).alias("suffix"))
    known = bounds.where("host IS NOT NULL").select("host", F.struct("rate", "bound").alias("by_host"))
    domains = bounds.where("host IS NULL AND domain IS NOT NULL").select("domain", "suffix", F.struct("rate", "bound").alias("by_domain"))
    tops = bounds.where("domain IS NULL").select("suffix", F.struct("rate", "bound").alias("by_suffix"))
    judged = hosts.join(known, "host", "left").join(domains, ["domain", "suffix"], "left").join(tops, "suffix", "left")
    judged = judged.select("host", F.coalesce("by_host", "by_domain", "by_suffix").alias("reputation"))

    fitting = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule, decision in sorted(rules, key=lambda x: len(x[0])):  # the longest is tested first
        name, slash, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + path)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    learnt = F.when(F.col("reputation.bound") > LIMIT, "block").otherwise("allow")
    return urls.join(judged, "host", "left").select(
        "page_id", "host", "path", fitting.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"), F.col("reputation.rate").alias("bad_rate")
    )
