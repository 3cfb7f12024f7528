"""URL filter: host rules, and character language models for what no rule decides.

Two variable-order Markov models learn the characters of the URLs that the
rules accept and of those they reject. The probability of a character after
its last five is interpolated with the one after its last three and its last
one (Witten-Bell smoothing: a context counts for as much as it was seen
against how many continuations it had). A URL's score is the difference of its
log-likelihoods under both models per character, less the threshold that
separates both classes best among URLs kept out of the training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitseq.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CONTEXTS = (1, 3, 5)
#: Probability of a character that no context has seen: one of the characters a URL may hold.
UNSEEN = 1 / 96

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rules(host: Column, path: Column, rules: Sequence[Rule], part: int | None = None) -> Column:
    """The longest of ``(verdict, host, path)`` rules that fits, as its verdict or (``part=None``) its text; else null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    return F.coalesce(*(F.when(fits(r), F.lit(r[1] + r[2] if part is None else r[part])) for r in longest_first), F.lit(None).cast("string"))


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram, gain``: log of a character's probability among accepted over rejected URLs, given the characters before it.

    ``grams`` has each string of five characters and the one that follows, with
    its counts ``a`` and ``r`` in the two classes.
    """
    longest = max(CONTEXTS) + 1
    lower = None
    for k in CONTEXTS:
        tail = F.substring("gram", longest - k, k + 1)
        counts = grams.groupBy(tail.alias("g")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        seen = counts.groupBy(F.substring("g", 1, k).alias("context")).agg(
            *(F.sum(c).alias(f"n{c}") for c in "ar"), *(F.count_if(F.col(c) > 0).alias(f"t{c}") for c in "ar")
        )
        known = counts.withColumn("context", F.substring("g", 1, k)).join(seen, "context")
        if lower is None:
            known = known.withColumns({"pa": F.lit(UNSEEN), "pr": F.lit(UNSEEN)})
        else:
            known = known.withColumn("shorter", F.substring("g", k - was + 1, was + 1)).join(lower, "shorter")
        p = lambda c: F.when(F.col(f"n{c}") == 0, F.col(f"p{c}")).otherwise((F.col(c) + F.col(f"t{c}") * F.col(f"p{c}")) / (F.col(f"n{c}") + F.col(f"t{c}")))
        lower, was = known.select(F.col("g").alias("shorter"), p("a").alias("pa"), p("r").alias("pr")), k
    return lower.select(F.col("shorter").alias("gram"), F.log(F.col("pa") / F.col("pr")).alias("gain"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    The verdict (``allow`` or ``block``) is the longest fitting rule's, or else
    the models'; only then there is a score, and ``allow`` needs 0 or more. A
    URL that is null or has no ``://`` has an empty host and path and scores 0,
    as does every URL where the rules have not decided on both kinds.
    """
    host, path = F.col("host"), F.col("path")
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    pages = pages.withColumns({"rule": by_rules(host, path, rules), "ruled": by_rules(host, path, rules, 0)})
    pages = pages.withColumn("address", F.xxhash64("host", "path"))
    text = F.concat(F.lit("^" * max(CONTEXTS)), host, path, F.lit("$"))
    part = F.when(F.col("ruled").isNull(), 2).otherwise((F.pmod("address", F.lit(5)) == 0).cast("int"))  # 0: learn, 1: calibrate, 2: judge
    unique = pages.where("host <> ''").groupBy("address", text.alias("text"), "ruled").agg(F.count("*").alias("n")).withColumn("part", part)
    starts = F.sequence(F.lit(1), F.length("text") - max(CONTEXTS))
    grams = unique.select("address", "ruled", "part", "n", F.explode(F.transform(starts, lambda i: F.substr("text", i, F.lit(max(CONTEXTS) + 1)))).alias("gram"))
    share = lambda verdict: F.sum(F.when((F.col("part") == 0) & (F.col("ruled") == verdict), F.col("n")).otherwise(0))
    model = gram_scores(written(grams.groupBy("gram").agg(share("allow").alias("a"), share("block").alias("r")), "url-grams"))
    scored = grams.where("part > 0").join(model, "gram").groupBy("address", "ruled").agg(F.avg("gain").alias("gain"))
    scored = written(scored, "url-scores")
    found = {r.ruled: r for r in scored.where("ruled is not null").groupBy("ruled").agg(F.avg("gain").alias("mean"), F.stddev_pop("gain").alias("spread")).collect()}
    threshold = None
    if len(found) == 2:
        a, b = found["allow"], found["block"]
        wa, wb = a.spread + 1e-6, b.spread + 1e-6
        threshold = (a.mean * wb + b.mean * wa) / (wa + wb)
    judged = scored.where("ruled is null").select("address", (F.col("gain") - F.lit(threshold)).alias("score"))
    score = F.when(F.col("ruled").isNull(), F.coalesce("score", F.lit(0.0)))
    verdict = F.coalesce("ruled", F.when(F.col("score") >= 0, "allow").otherwise("block"))
    return pages.join(judged, "address", "left").withColumn("score", score).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
