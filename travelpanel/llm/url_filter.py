"""Accept or block URLs by rules, and by a character model of ruled URLs for the rest.

Two variable-order Markov models over URL characters are counted, one from URLs
that the rules accept and one from those that they reject. A URL without a rule is
judged by the difference of its log-likelihoods per character, against a threshold
calibrated on ruled URLs that the models have not seen. All of it is column
expressions, aggregations and joins of tables whose size the alphabet fixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Symbols: a-z, then digits, slash, dot, hyphen and everything else; 0 stands before the start.
SYMBOLS = 32
BEFORE = "`"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, UPPER.lower()), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path such as
    ``example.com/en/``; a rule fits its host and all subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own, slash, rest = text.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def grams(text: Column, context: int) -> Column:
    """For each character, the number made of it and the ``context`` symbols before it."""
    digits, marks = "0123456789", "/.-"
    shown = F.translate(F.translate(F.lower(text), digits, "{" * 10), marks, "|}~")
    plain = F.regexp_replace(shown, r"[^a-z{|}~]", "\x7f")
    codes = F.transform(F.split(F.concat(F.lit(BEFORE * context), plain), ""), lambda c: F.ascii(c) - 96)
    codes = F.filter(codes, lambda c: c >= 0)  # splitting may leave an empty end
    count, joined = F.size(codes) - context, codes
    for k in range(1, context + 1):
        joined = F.zip_with(
            F.slice(joined, 1, F.size(codes) - k), F.slice(codes, k + 1, F.size(codes) - k), lambda a, b: a * SYMBOLS + b
        )
    return F.when(count > 0, joined).otherwise(F.array().cast("array<int>"))


def log_ratios(counts: DataFrame, context: int) -> list[int]:
    """Thousandths of log P(symbol | accepted) - log P(symbol | rejected) for every gram.

    ``counts`` has ``gram``, ``accepted`` and ``rejected``. The longest context seen
    counts most; each order leans on the next shorter one by the number of different
    symbols seen after the context.
    """
    spark = counts.sparkSession
    shorter = spark.range(1).select(F.lit(0).alias("tail"), *(F.lit(1 / SYMBOLS).alias(f"{c}_low") for c in ("accepted", "rejected")))
    for k in range(context + 1):
        size = SYMBOLS ** (k + 1)
        seen = counts.groupBy((F.col("gram") % size).alias("id")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        after = Window.partitionBy(F.floor(F.col("id") / SYMBOLS))
        level = spark.range(size).join(seen, "id", "left").fillna(0)
        level = level.withColumns(
            {f"{c}_{n}": F.sum(v).over(after) for c in ("accepted", "rejected") for n, v in (("all", F.col(c)), ("kinds", (F.col(c) > 0).cast("int")))}
        )
        smooth = {
            f"{c}_low": F.when(F.col(f"{c}_all") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_low")) / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_low"))
            for c in ("accepted", "rejected")
        }
        shorter = level.join(shorter, F.col("id") % SYMBOLS**k == F.col("tail")).select(F.col("id").alias("tail"), *(v.alias(n) for n, v in smooth.items()))
    rows = shorter.select("tail", F.round(1000 * F.log(F.col("accepted_low") / F.col("rejected_low"))).cast("int").alias("r")).collect()
    ratios = [0] * SYMBOLS ** (context + 1)
    for row in rows:
        ratios[row["tail"]] = row["r"]
    return ratios


def mean_ratio(text: Column, ratios: list[int], context: int) -> Column:
    """The log-likelihood difference of a text per character; 0 for an empty one."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")  # folded to a constant
    found = grams(text, context)
    total = F.aggregate(found, F.lit(0).cast("long"), lambda s, g: s + F.element_at(table, g + 1))
    return F.when(F.size(found) > 0, total / 1000 / F.size(found)).otherwise(0.0)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], context: int = 2) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    The rule's verdict holds where one fits; otherwise a URL is allowed if its score
    is at least the threshold that best parts the accepted from the rejected URLs
    of a held-out fifth. Without URLs of both kinds to learn from every score is
    near 0 and the threshold is 0. A URL without a host is judged like any other
    text: its score is 0.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    text = F.concat("host", "path")
    ruled = parts.select(text.alias("text"), (verdict == "allow").alias("good")).where("good is not null")
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = (
        ruled.where(~held_out)
        .select("good", F.explode(grams(F.col("text"), context)).alias("gram"))
        .groupBy("gram")
        .agg(F.sum(F.col("good").cast("int")).alias("accepted"), F.sum((~F.col("good")).cast("int")).alias("rejected"))
    )
    ratios = log_ratios(counts, context)
    threshold = _threshold(ruled.where(held_out).select("good", mean_ratio(F.col("text"), ratios, context).alias("score")))
    score = mean_ratio(text, ratios, context)
    return parts.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"),
    )


def _threshold(scored: DataFrame) -> float:
    """The score, in hundredths, that leaves the smallest sum of both error rates; 0 without both kinds."""
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.sum(F.col("good").cast("int")).alias("good"), F.sum((~F.col("good")).cast("int")).alias("bad")
    )
    rows = sorted(map(tuple, bins.collect()))  # as many as hundredths between the extreme scores
    good, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not good or not bad:
        return 0.0
    best, at, lost, passed = bad / bad, rows[0][0], 0, bad
    for b, g, r in rows:
        if lost / good + passed / bad < best:
            best, at = lost / good + passed / bad, b
        lost, passed = lost + g, passed - r
    return at / 100
