"""Judge urls by rules and by the reputation of their hosts.

The share of bad pages of a host is estimated from labelled page outcomes. Few
outcomes say little about a host, so its estimate is shrunk towards that of its
registered domain, which is shrunk towards its suffix, and that towards all
hosts. How strongly is itself estimated from how much the hosts, domains or
suffixes differ. A host is blocked when even the lower bound of its share is high.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.llm.common import stored, table

#: (host and path, verdict). A rule holds for its host and all subdomains; the longest wins.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Common suffixes of several labels, under which unrelated sites register; a fuller list can be passed.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.il", "co.id",
            "co.jp", "ne.jp", "or.jp", "co.kr", "or.kr", "com.cn", "com.hk", "com.tw", "com.sg", "com.my", "com.tr", "com.ua",
            "com.br", "org.br", "com.ar", "com.mx", "com.co", "com.pe")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; '' if there is none."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest of a short list of rules that fits, else null."""
    found = [F.when(F.concat(F.lit("."), host).endswith("." + at) & path.startswith("/" + rest),
                    F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
             for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])) for at, _, rest in [rule.partition("/")]]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def registered(host: Column, suffixes: Iterable[str] = SUFFIXES) -> Column:
    """Struct (domain, suffix): the longest of ``suffixes`` that fits, or the last label, and one label more."""
    by_size: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_size.setdefault(suffix.count(".") + 1, []).append(suffix)
    last = lambda n: F.substring_index(host, ".", -n)
    parts = lambda n: F.struct(last(n + 1).alias("domain"), last(n).alias("suffix"))
    return F.coalesce(*(F.when(last(n).isin(by_size[n]), parts(n)) for n in sorted(by_size, reverse=True)), parts(1))


def _shrunk(counts: DataFrame, level: str, parent: DataFrame | None, above: str) -> DataFrame:
    """(level, mean, strength): posterior of each group of one level.

    The prior's mean is the parent's posterior mean. Its strength comes from the
    spread of the groups around it, by moments of the beta-binomial law.
    """
    groups = counts.groupBy(*dict.fromkeys([level, above])).agg(F.sum("bad").alias("x"), F.sum("n").alias("n"))
    if parent is None:
        whole = counts.agg(F.sum("bad"), F.sum("n")).first()
        groups = groups.withColumn("m", F.lit(((whole[0] or 0) + 0.5) / ((whole[1] or 0) + 1)))
    else:
        groups = groups.join(parent.select(above, F.col("mean").alias("m")), above)
    chance = F.col("m") * (1 - F.col("m"))
    spread, least, pairs = groups.agg(
        F.sum((F.col("x") - F.col("n") * F.col("m")) ** 2), F.sum(F.col("n") * chance),
        F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    alike = min(0.99, max(0.001, (spread - least) / pairs)) if pairs else 0.5
    prior = 1 / alike - 1
    return groups.select(*dict.fromkeys([level, above]), ((F.col("x") + prior * F.col("m")) / (F.col("n") + prior)).alias("mean"),
                         (F.col("n") + prior).alias("strength"))


def host_reputation(outcomes: DataFrame, deviations: float = 1.64, suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """(host, bad_share, lower_bound) for rows of (host, bad 0/1; null: not labelled).

    The lower bound lies ``deviations`` standard deviations below the posterior
    mean. The registered domain is one label more than the suffix, which is the
    longest of ``suffixes`` that fits, or else the last label.
    """
    counts = (outcomes.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
              .withColumn("_at", registered(F.col("host"), suffixes)).select("host", "bad", "n", "_at.*"))
    counts = stored(counts, "host-counts")  # every level reads them
    domains = _shrunk(counts, "domain", _shrunk(counts, "suffix", None, "suffix"), "suffix")
    mean, error = F.col("mean"), F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return _shrunk(counts, "host", domains, "domain").select(
        "host", mean.alias("bad_share"), F.greatest(F.lit(0.0), mean - deviations * error).alias("lower_bound"))


def judged(pages: DataFrame, outcomes: DataFrame, key: str = "page_id", url: str = "url",
           rules: list[tuple[str, str]] = RULES, most: float = 0.5,
           suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """(key, host, path, rule, verdict, bad_share, lower_bound) of every page.

    ``outcomes`` has (host, bad). The longest rule that fits decides; without one
    a page is blocked if its host's lower bound is above ``most``. Null urls and
    urls without :// have an empty host and path. Hosts that ``outcomes`` lacks are
    allowed. Repeated pages stay repeated; other columns are ignored.
    """
    pages = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    found = F.when(F.col("lower_bound") > most, "block").otherwise("allow")
    return (pages.join(host_reputation(outcomes, suffixes=suffixes), "host", "left").withColumn("_rule", rule)
            .select(key, "host", "path", "_rule.rule", F.coalesce("_rule.verdict", found).alias("verdict"),
                    "bad_share", "lower_bound"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page; a page is bad if the document taken from it has low quality.

    The first number in a page's path is the id of that document.
    """
    pages, labels = table(spark, data_dir, "pages").select("page_id", "url"), table(spark, data_dir, "labels")
    source = F.try_to_number(F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})", 1), F.lit("9" * 18)).cast("long")
    outcomes = (pages.select(host_of(F.col("url")).alias("host"), source.alias("doc_id"))
                .join(labels.select("doc_id", (1 - F.col("quality")).alias("bad")), "doc_id", "left"))
    return judged(pages, outcomes)
