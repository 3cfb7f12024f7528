"""Toxicity by weighted finite-state transducers over clauses.

Word lists turn the words of a clause into symbols and weights of insults and
threats. Three small transducers read the symbols: what follows a negation is
negated for a few words, what follows a verb of speaking is reported until the
clause ends, and a clause with a target addresses somebody. They are composed
into one table, whose transitions say how much an insult or threat counts in
its scope. A document's score is a calibrated function of its matched clauses;
clauses without an insult or threat cost only a substring search. Whatever is
not a letter parts words.

Word lists for targets, negations, reports and threats are small and fixed.
Insults are word beginnings learned from labelled documents, since inflected
and compounded insults share their beginning.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGETS = "you your you're youre yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú usted ustedes vosotros he she they him her them"
NEGATIONS = "not no never isn't aren't don't wasn't without nicht kein keine nie niemals ohne pas jamais sans nunca sin ni"
REPORTS = "said says saying wrote writes quoted called reported claims sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó"
THREATS = {"kill": 2.0, "murder": 1.5, "strangle": 2.0, "töten": 2.0, "umbringen": 2.0, "tuerai": 2.0, "mataré": 2.0}
#: Insults used where no labels are given.
SEED_INSULTS = {"idiot": 2.0, "moron": 2.0, "imbecil": 2.0, "stupid": 1.5, "worthless": 1.5, "pathetic": 1.5}

CLAUSE_END = re.compile(r"[.!?;:\n]+")
#: What parts words besides spaces.
NO_LETTER = re.compile(r"[^\w ]+|[\d_]+")
#: The same without the apostrophe, which may also stand inside a word.
AROUND = re.compile(r"[^\w' ]+|[\d_]+")
PREFIXES = (4, 5, 6, 8)
NEGATED_WORDS = 3
SURPRISE = 16.0

#: A transducer: for each state, the next state per symbol (others: "") and the factor of an insult or threat read there.
Transducer = dict[int, tuple[dict[str, int], float]]
#: Scope of a negation: the state is how many more words it covers.
NEGATION: Transducer = {n: ({"not": NEGATED_WORDS, "report": n, "": max(0, n - 1)}, 0.3 if n else 1.0) for n in range(NEGATED_WORDS + 1)}
#: Reported speech, from a verb of speaking on.
REPORTED: Transducer = {0: ({"report": 1, "": 0}, 1.0), 1: ({"": 1}, 0.5)}
#: Whether a target was named; it decides at the clause's end, as a target may follow the insult.
AIMED: Transducer = {0: ({"target": 1, "": 0}, 1.0), 1: ({"": 1}, 1.0)}
#: Factors of insults and of threats in a clause that ends in each state of ``AIMED``.
AIMS = {0: (1.0, 0.0), 1: (1.25, 1.0)}


def compose(*parts: Transducer) -> dict[tuple[int, ...], tuple[dict[str, tuple[int, ...]], float]]:
    """One transducer that runs ``parts`` side by side and multiplies their factors; all start in state 0."""
    table, open_states = {}, [(0,) * len(parts)]
    while open_states:
        state = open_states.pop()
        if state in table:
            continue
        here = [part[s] for part, s in zip(parts, state)]
        symbols = {symbol for moves, _ in here for symbol in moves}
        moves = {symbol: tuple(m.get(symbol, m[""]) for m, _ in here) for symbol in symbols}
        table[state] = moves, math.prod(factor for _, factor in here)
        open_states += moves.values()
    return table


SCOPES = compose(NEGATION, REPORTED, AIMED)


@dataclass(frozen=True)
class Grammar:
    """Weighted symbols and the calibration of a document's score."""

    insults: dict[str, float]
    bias: float = -4.0
    slope: float = 1.5
    symbols: dict[str, str] = field(default_factory=lambda: {w: s for s, ws in (("target", TARGETS), ("not", NEGATIONS), ("report", REPORTS)) for w in ws.split()})

    def finder(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for beginning in {*self.insults, *THREATS}:
            found.add_word(f" {beginning}", 1)
        found.make_automaton()
        return found

    def weight(self, word: str) -> float:
        """The largest weight among the beginnings of ``word`` that the grammar knows."""
        return max((self.insults[word[:n]] for n in range(3, min(len(word), max(PREFIXES)) + 1) if word[:n] in self.insults), default=0.0)

    def symbol(self, word: str) -> str | None:
        return "not" if word.endswith("n't") else self.symbols.get(word)

    def words(self, clause: str) -> list[str]:
        """Words of a lower-case clause. Contractions with a symbol stay whole; other apostrophes part words, as in "l'idiot"."""
        words = []
        for word in AROUND.sub(" ", clause.replace("’", "'")).split():
            whole = word.strip("'")
            words += [whole] if "'" not in word or self.symbol(whole) else word.replace("'", " ").split()
        return words

    def clause(self, words: list[str]) -> float:
        """Total weight of the clause's insults and threats in their scopes."""
        state, insults, threats = (0, 0, 0), 0.0, 0.0
        for word in words:
            symbol = self.symbol(word) or ""
            moves, factor = SCOPES[state]
            if symbol not in ("not", "report"):
                insults += factor * self.weight(word)
                threats += factor * THREATS.get(word, 0.0)
            state = moves.get(symbol, moves[""])
        aimed, threatened = AIMS[state[-1]]
        return aimed * insults + threatened * threats

    def matched(self, text: str, finder: ahocorasick.Automaton) -> float:
        """Diminishing sum over the matched clauses of a whole text."""
        text = text.lower()
        if next(finder.iter(" " + NO_LETTER.sub(" ", text)), None) is None:
            return 0.0
        total = 0.0
        for clause in CLAUSE_END.split(text):
            if next(finder.iter(" " + NO_LETTER.sub(" ", clause)), None) is not None:
                total += self.clause(self.words(clause))
        return math.log1p(total)

    def score(self, matched: float) -> float:
        return 1 / (1 + math.exp(-(self.bias + self.slope * matched)))


def beginnings(text: str) -> set[str]:
    """Distinct words of a text cut to each length of ``PREFIXES``."""
    words = set(NO_LETTER.sub(" ", text.lower()).split())
    return {w[:n] for w in words for n in PREFIXES if len(w) >= n}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per beginning, in how many of the task's toxic and clean texts it stands."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            (toxic if label else clean).update(beginnings(text or ""))
    terms = list(toxic | clean)
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 12_000, terms: int = 5_000) -> Grammar:
    """Learn insults and the calibration from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are left out).
    At most ``sample`` labelled documents of each class are used, chosen by a
    hash of their id: three quarters to find insults, a quarter to calibrate. The
    ``terms`` strongest insults are kept. Without labelled documents of both
    classes, the grammar has its built-in insults.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    chosen = known.where("toxic = 1").orderBy("h").limit(sample).unionByName(known.where("toxic = 0").orderBy("h").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select("text", "toxic", "h").persist()
    try:
        sizes = dict(texts.groupBy("toxic").count().collect())
        if len(sizes) < 2 or min(sizes.values()) < 8:
            return Grammar(SEED_INSULTS)
        share = F.pmod("h", F.lit(4))
        counts = texts.where(share > 0).select("text", "toxic").mapInArrow(_count, "term string, toxic bigint, clean bigint")
        counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        t, c, base = F.col("toxic"), F.col("clean"), sizes[1] / (sizes[0] + sizes[1])
        # Log-likelihood gain over the share of toxic texts: chance alone reaches SURPRISE in none of millions of terms.
        gain = t * F.log(t / (t + c) / base) + F.when(c > 0, c * F.log(c / (t + c) / (1 - base))).otherwise(0.0)
        found = counts.where((t > 0) & (t / (t + c) > 3 * base / (1 + 2 * base))).withColumn("gain", gain).where(F.col("gain") > SURPRISE)
        weight = F.least(F.log((t + 0.5) / (c + 0.5) * (1 - base) / base), F.lit(4.0)) / 2
        best = {r.term: r for r in found.select("term", "toxic", weight.alias("weight")).orderBy(F.desc("gain"), "term").limit(terms).collect()}
        # A beginning that nearly always goes on the same way says less than the longer one.
        longer = {term[:n] for term, r in best.items() for n in PREFIXES if n < len(term) and term[:n] in best and r.toxic > 0.9 * best[term[:n]].toxic}
        insults = {term: r.weight for term, r in best.items() if term not in longer}
        if not insults:
            return Grammar(SEED_INSULTS)
        grammar = Grammar(insults)
        held = texts.where(share == 0).select("toxic", matched(grammar, F.col("text")).alias("x")).collect()
    finally:
        texts.unpersist()
    bias, slope = calibrate(np.array([r.x for r in held]), np.array([r.toxic for r in held]))
    return Grammar(insults, bias, slope)


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Ridge-penalised logistic regression of ``y`` on one feature, by Newton steps."""
    if not len(x) or y.min() == y.max():
        return Grammar.bias, Grammar.slope
    w, features = np.zeros(2), np.column_stack([np.ones(len(x)), x])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ w))
        bend = (features * (p * (1 - p))[:, None]).T @ features + np.diag([0.01, 0.1])
        w += np.clip(np.linalg.solve(bend, features.T @ (y - p) - np.array([0.01, 0.1]) * w), -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def matched(grammar: Grammar, text: Column) -> Column:
    """Weight of a text's matched clauses; 0 for null, empty and clean texts."""

    @F.arrow_udf("double")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = grammar.finder()
        for texts in batches:
            yield pa.array([grammar.matched(t.as_py() or "", finder) for t in texts], pa.float64())

    return of_batch.asNondeterministic()(text)


def toxicity(grammar: Grammar, text: Column) -> Column:
    """Score from 0 to 1 of every text, null and empty ones included."""
    return 1 / (1 + F.exp(-(F.lit(grammar.bias) + F.lit(grammar.slope) * matched(grammar, text))))
