"""Document quality: fixed bounds on word statistics, then robust multivariate outliers.

The statistics of a text (word length, symbols, repeated lines and repeated
phrases) are transformed so that ordinary documents lie in one cloud. For each
language and source, the centre and covariance of that cloud are those of its
densest part (the minimum covariance determinant), found by concentration
steps: estimate, measure every document's Mahalanobis distance, estimate again
from the nearer ones. Documents too far from their cloud are rejected.

Everything is a DataFrame expression; a step is one pass over a narrow table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitseq.llm.storage import written

WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Share of a group's documents that its estimate is taken from, and the factor by which their covariance is too small (four normal statistics).
CORE = 0.75
CORE_SHRINKS = 1.487
STEPS = 3
#: Sources with fewer documents are judged together with the other small sources of their language.
MIN_GROUP = 100
#: Groups below this size have no estimate; their documents are kept.
MIN_ESTIMATE = 20
#: Squared distance that one ordinary document in a million exceeds, for four statistics.
CUTOFF = 33.4
#: Each transformed statistic with its smallest standard deviation, so that one that hardly varies can't reject by noise.
STATISTICS = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.1,
    "ln(1 + 10 * n_symbols / greatest(n_words, 1))": 0.2,
    "n_repeat_words / greatest(n_words, 1)": 0.1,
    "ln(1 + n_dup_lines)": 0.3,
}
#: Most groups whose estimates are sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 50_000


def word_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are runs of anything but ASCII white space; a null text has none.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in a three-word window that the text has twice
    or more. For the latter, window hashes are packed with their positions into
    integers and sorted, so that equal windows become neighbours; those whose
    hashes meet are then compared by their words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda line: F.rlike(line, F.lit(WORD))
    lines = docs.withColumns({"_words": F.filter(F.split(text, SPACES), lambda w: w != ""), "_lines": F.filter(F.split(text, "\n"), has_word)})
    counted = lines.select(
        *(c for c in docs.columns if c != text_col),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "_words",
        F.expr("int(ceil(log2(size(_words) + 2)))").alias("_bits"),
    )
    windows = counted.withColumn("_windows", F.expr("""
        if(size(_words) < 4, array(), sort_array(transform(sequence(0, size(_words) - 3),
            i -> shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | bigint(i))))"""))
    alike = windows.withColumn("_alike", F.expr("""
        sort_array(transform(
            filter(_windows, (w, i) -> shiftright(w, _bits) = shiftright(get(_windows, i - 1), _bits)
                                    or shiftright(w, _bits) = shiftright(get(_windows, i + 1), _bits)),
            w -> named_struct('text', concat_ws(' ', slice(_words, int(w & (shiftleft(1L, _bits) - 1)) + 1, 3)), 'at', w & (shiftleft(1L, _bits) - 1))))"""))
    repeated = alike.withColumn("_places", F.expr("""
        sort_array(transform(
            filter(_alike, (w, i) -> w.text = get(_alike, i - 1).text or w.text = get(_alike, i + 1).text), w -> w.at))"""))
    # Each window covers three words, less those that the repeated window before it covers.
    covered = F.expr("bigint(aggregate(transform(_places, (p, i) -> least(3L, p - coalesce(get(_places, i - 1), -3L))), 0L, (n, x) -> n + x))")
    return repeated.withColumn("n_repeat_words", covered).drop("_words", "_bits", "_windows", "_alike", "_places")


def _distance(n: int) -> Column:
    """Squared Mahalanobis distance of ``z0..`` from centre ``m0..`` under the Cholesky factor ``l00..``."""
    y: list[Column] = []
    for i in range(n):
        y.append((F.col(f"z{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * y[j] for j in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return sum((v * v for v in y[1:]), y[0] * y[0])


def _factor(groups: DataFrame, n: int) -> DataFrame:
    """Groups with the Cholesky factor of their covariance ``c00..``, column after column."""
    for j in range(n):
        rest = lambda i: F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        groups = groups.withColumn(f"l{j}{j}", F.sqrt(F.greatest(rest(j), F.lit(1e-6))))
        groups = groups.withColumns({f"l{i}{j}": rest(i) / F.col(f"l{j}{j}") for i in range(j + 1, n)})
    return groups.select("cloud", *(f"m{i}" for i in range(n)), *(f"l{i}{j}" for i in range(n) for j in range(i + 1)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the word statistics, ``base_failed``, ``distance`` and ``kept`` of every document.

    ``base_failed`` documents (fewer than ``MIN_WORDS`` words, or more than half of
    them repeated) are never kept and shape no estimate. Null languages and
    sources count as empty ones; repeated rows are judged and returned as often
    as they stand there; a null text has no words.
    """
    n, floors = len(STATISTICS), list(STATISTICS.values())
    labels = {c: F.coalesce(c, F.lit("")) for c in ("lang", "source")}
    stats = written(word_statistics(docs.select("doc_id", "lang", "source", "text")).withColumns(labels), "quality-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    stats = stats.withColumns({f"z{i}": F.expr(e) for i, e in enumerate(STATISTICS)})

    sizes = written(stats.groupBy("lang", "source").agg(F.count_if(~failed).alias("n")), "quality-groups")
    send = F.broadcast if sizes.count() <= BROADCAST_GROUPS else lambda groups: groups
    cloud = F.when(F.col("n") >= MIN_GROUP, F.concat_ws("/", "lang", "source")).otherwise(F.col("lang"))
    stats = stats.join(send(sizes.select("lang", "source", cloud.alias("cloud"))), ["lang", "source"])
    fit = stats.where(~F.col("base_failed"))

    middle = lambda i, q: F.percentile_approx(f"z{i}", q, 1000)
    start = fit.groupBy("cloud").agg(*(middle(i, [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(n)), F.count("*").alias("n"))
    start = start.where(F.col("n") >= MIN_ESTIMATE).select("cloud",
        *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(n)),
        *((F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(floors[i])) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(n) for j in range(i + 1)))
    estimate = written(start, "quality-estimates")
    for _ in range(STEPS):
        measured = fit.join(send(estimate), "cloud").withColumn("distance", _distance(n)).select("cloud", "distance", *(f"z{i}" for i in range(n)))
        edge = measured.groupBy("cloud").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = measured.join(send(edge), "cloud").where("distance <= edge")
        moments = core.groupBy("cloud").agg(
            *(F.avg(f"z{i}").alias(f"m{i}") for i in range(n)),
            *((F.covar_pop(f"z{i}", f"z{j}") * CORE_SHRINKS + F.lit(floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)))
        estimate = written(_factor(moments, n), "quality-estimates")
    judged = stats.join(send(estimate), "cloud", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(n)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
