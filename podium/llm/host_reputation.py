"""Block urls by rule, or by their host's reputation.

Labelled page outcomes are counted per host and shrunk from suffix to registered
domain to host (`shrinkage`).  A host is blocked when even the lower bound of its
posterior share of bad pages is above the limit, so a few bad pages on a small
host are not enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.shrinkage import shrunk_rates

BAD_SHARE = 0.5
DEVIATIONS = 1.645
#: Common suffixes of two labels, under which sites register their own domains.
LONG_SUFFIXES = tuple(
    f"{kind}.{country}"
    for country, kinds in {
        "ar": "com gob org", "au": "com net org edu gov id", "br": "com net org edu gov", "cn": "com net org edu gov ac", "hk": "com net org edu gov",
        "id": "co or ac go", "il": "co org ac gov", "in": "co net org ac gov", "jp": "co ne or ac go", "kr": "co or ac go", "mx": "com org edu gob",
        "my": "com net org edu gov", "nz": "co net org ac govt", "pl": "com net org edu gov", "sg": "com net org edu gov", "th": "co or ac go",
        "tr": "com net org edu gov", "tw": "com net org edu gov", "ua": "com net org edu gov", "uk": "co org ac gov me ltd plc net", "za": "co org ac gov",
    }.items()
    for kind in kinds.split()
)


def url_host(url: Column) -> Column:
    """What stands between `://` and the next `/`, `?` or `#`, in lower-case ASCII; '' without one."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; '' without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule is (verdict, host, path).  It fits the host and its subdomains where
    the path starts with the rule's path.  Rules are few, given by the caller.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_verdicts(
    outcomes: DataFrame, bad_share: float = BAD_SHARE, deviations: float = DEVIATIONS, long_suffixes: Sequence[str] = LONG_SUFFIXES
) -> DataFrame:
    """One row per host of `outcomes` (host, bad boolean): host, bad_rate, least_bad_rate, verdict.

    The suffix is the host's last label, or its last two if they are one of
    `long_suffixes`; the registered domain has one label more.
    A null outcome counts for nothing.
    """
    counted = outcomes.groupBy("host").agg(
        F.sum(F.col("bad").cast("int")).alias("good"), F.count("bad").alias("total")
    ).fillna(0, ["good"])
    last, two, three = (F.substring_index("host", ".", -k) for k in (1, 2, 3))
    long = two.isin(*long_suffixes)
    nested = counted.select(
        F.when(long, two).otherwise(last).alias("suffix"), F.when(long, three).otherwise(two).alias("domain"), "host", "good", "total"
    )
    rates = shrunk_rates(nested, ["suffix", "domain", "host"])
    n = F.col("alpha") + F.col("beta")
    rate = F.col("alpha") / n
    least = rate - deviations * F.sqrt(rate * (1 - rate) / (n + 1))
    return rates.select(
        "host", rate.alias("bad_rate"), least.alias("least_bad_rate"), F.when(least > bad_share, "block").otherwise("allow").alias("verdict")
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    page_id: str = "page_id",
    url: str = "url",
    **options,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_rate.

    The longest fitting rule decides, else the host's reputation.  A null url,
    or one without `://`, has an empty host and path and is judged like any
    other host; a host without outcomes is allowed.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = rows.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    hosts = host_verdicts(outcomes, **options).select("host", "bad_rate", F.col("verdict").alias("reputed"))
    return rows.join(hosts, "host", "left").select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", "reputed", F.lit("allow")).alias("verdict"), "bad_rate"
    )
