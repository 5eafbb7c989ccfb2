"""URL filter: host and path rules, and character language models for everything else.

Two smoothed variable-order Markov models are counted over all URLs, one from unwanted and one
from accepted addresses. A URL's mean log-likelihood ratio per character, against a threshold
calibrated on the same URLs, decides where no rule does. Only SQL expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters that the models tell apart besides a-z; digits count as 0 and all others as *.
MARKS = "-._~/:%+@0*^$"
# Longest context plus the character itself. There are at most 39**4 = 2.3 million such
# sequences, whatever the input, so the table of their ratios may be broadcast.
ORDER = 4
# Words in host names whose sites serve as examples of unwanted ones.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
# Width of the bins in which the threshold is sought.
BIN = 0.05


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null. Of equally
    long rules the first given wins."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _model_text(host: Column, path: Column) -> Column:
    lowered = F.translate(F.concat(host, path), UPPER + "123456789^$", LOWER + "000000000**")
    return F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(lowered, r"[^a-z\-._~/:%+@0*]", "*"), F.lit("$"))


def _character_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each ``gram``'s last character after the ones before it, from
    its counts in unwanted (``bad``) and accepted (``good``) URLs, by Witten-Bell smoothing:
    each context leans on the next shorter one as much as it has distinct successors."""
    ratios = None
    for size in range(1, ORDER + 1):
        counts = grams.groupBy(F.substring("gram", ORDER - size + 1, size).alias("g")).agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good")
        )
        context = F.substring("g", 1, size - 1)
        totals = counts.groupBy(context.alias("context")).agg(
            *(F.sum(c).alias(f"{c}_all") for c in ("bad", "good")),
            *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("bad", "good")),
        )
        level = counts.withColumn("context", context).join(totals, "context")
        if ratios is None:
            below = {c: F.lit(1 / 39) for c in ("bad", "good")}
        else:
            level = level.withColumn("shorter", F.substring("g", 2, size - 1)).join(
                ratios.select(F.col("g").alias("shorter"), F.col("p_bad").alias("b_bad"), F.col("p_good").alias("b_good")),
                "shorter",
            )
            below = {c: F.col(f"b_{c}") for c in ("bad", "good")}
        ratios = level.select("g", *(
            F.when(F.col(f"{c}_all") == 0, below[c]).otherwise(
                (F.col(c) + F.col(f"{c}_kinds") * below[c]) / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))
            ).alias(f"p_{c}") for c in ("bad", "good")
        ))
    return ratios.select(F.col("g").alias("gram"), F.log(F.col("p_bad") / F.col("p_good")).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """Score above which a URL counts as unwanted: where the two kinds' error rates sum lowest."""
    bins = scores.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(
        F.sum(F.col("unwanted").cast("long")).alias("bad"), F.sum((~F.col("unwanted")).cast("long")).alias("good")
    ).orderBy("bin").collect()
    bad, good = sum(b["bad"] for b in bins), sum(b["good"] for b in bins)
    if not bad or not good:
        return float("inf")
    best, found, passed_bad, left_good = 1.0, float("inf"), 0, good
    for b in bins:
        passed_bad, left_good = passed_bad + b["bad"], left_good - b["good"]
        errors = passed_bad / bad + left_good / good
        if errors < best:
            best, found = errors, (b["bin"] + 1) * BIN
    return found


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], unwanted_words: Sequence[str] = UNWANTED_WORDS,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Judge every URL. Returns one row per row of ``pages``: the id column, ``host``, ``path``,
    ``rule`` (that decided, or null), ``verdict`` (allow or block) and ``score`` (mean log ratio
    per character; higher: more like unwanted URLs).

    URLs whose host has one of ``unwanted_words`` between dots, hyphens or digits are the
    examples of unwanted ones, all others of accepted ones. Without any example of one kind
    every URL without a rule is allowed, as is a null URL.
    """
    url = F.col(url_col).cast("string")
    parsed = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "text", _model_text(F.col("host"), F.col("path"))
    )
    unwanted = F.col("host").rlike(r"(^|[.0-9-])(" + "|".join(unwanted_words) + r")([.0-9-]|$)")
    texts = parsed.groupBy("text").agg(F.max(unwanted).alias("unwanted"), F.count("*").alias("n"))
    places = F.sequence(F.lit(1), F.length("text") - (ORDER - 1))
    spelled = texts.select(
        "text", "unwanted", "n", F.explode(F.transform(places, lambda i: F.substring(F.col("text"), i, F.lit(ORDER)))).alias("gram")
    )
    grams = spelled.groupBy("gram").agg(
        F.sum(F.when(F.col("unwanted"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("unwanted"), 0).otherwise(F.col("n"))).alias("good"),
    )
    scores = spelled.join(F.broadcast(_character_ratios(grams)), "gram").groupBy("text", "unwanted").agg(
        F.avg("ratio").alias("score")
    )
    limit = _threshold(scores)
    chosen = matching_rule(F.col("host"), F.col("path"), rules)
    return parsed.join(scores.select("text", "score"), "text", "left").withColumn("chosen", chosen).select(
        id_col, "host", "path", F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", F.when(F.col("score") >= limit, "block").otherwise("allow")).alias("verdict"), "score",
    )
