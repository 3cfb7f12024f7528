"""Ranked lexical search for a stated set of queries over all documents.

The index is stratified by length: documents whose lengths give the same
normaliser ``m`` form a stratum, and a term's postings are ordered by stratum
and frequency. All postings of one term, stratum and frequency add the same
score, which is computed once. A stratum's largest frequencies bound what any of
its documents can score for a query, so each query visits the strata from the
highest bound down and stops where its ten best can't change any more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitseq.llm.storage import written

#: Letters, digits and all characters beyond ASCII belong to terms, with A-Z lower-cased; the rest separates them.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Queries answered in one pass over the index, and documents that a task indexes at a time.
QUERIES_AT_ONCE, DOCS_AT_ONCE = 2_000, 65_536
#: Strata visited first; each further visit takes four times as many.
FIRST_VISIT = 8
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def spans(first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """All integers of the ranges [first, after), one range after the other."""
    sizes = after - first
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


def starts_of(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins, and the end."""
    changed = reduce(np.logical_or, [k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]])


class Strata:
    """The index of some documents: ``ids``, normalisers ``m``, and ``term`` and ``tf`` for every posting in ``doc``."""

    def __init__(self, ids, m, doc, term, tf, weights):
        self.ids, (levels, stratum) = ids, np.unique(m, return_inverse=True)
        self.count = len(levels)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        stratum = stratum[self.doc]
        alike = starts_of(term, stratum, tf)
        head = alike[:-1]
        impact = weights[term[head]] * ((1_000_000_000 * tf[head]) // (1000 * tf[head] + 8 * levels[stratum[head]]))
        self.impact = np.repeat(impact, np.diff(alike))
        # One list per term and stratum, whose last posting has the largest frequency.
        self.begin = starts_of(term, stratum)
        self.stratum, self.most = stratum[self.begin[:-1]], self.impact[self.begin[1:] - 1]
        self.of_term = np.searchsorted(term[self.begin[:-1]], np.arange(len(weights) + 1))

    def search(self, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, highest first) after the documents of this index; sums stay exact in doubles."""
        lists = spans(self.of_term[query], self.of_term[query + 1])
        bounds = np.bincount(self.stratum[lists], self.most[lists], minlength=self.count)
        order, done, visit = np.argsort(-bounds, kind="stable"), 0, FIRST_VISIT
        while done < self.count:
            least = max(1, best[0][k - 1] if len(best[0]) == k else 1)
            if bounds[order[done]] < least:
                break
            wanted = np.zeros(self.count, dtype=bool)
            wanted[order[done : done + visit]] = True
            hit = lists[wanted[self.stratum[lists]]]
            postings = spans(self.begin[hit], self.begin[hit + 1])
            scores = np.bincount(self.doc[postings], self.impact[postings])
            found = np.flatnonzero(scores >= least)
            scores, ids = np.concatenate([best[0], scores[found]]), np.concatenate([best[1], self.ids[found]])
            top = np.lexsort((ids, -scores))[:k]
            best, done, visit = (scores[top], ids[top]), done + visit, 4 * visit
        return best


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of ``vocabulary`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, offsets, numbers, tfs = [], [0], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                numbers.extend(held)
                tfs.extend(held.values())
                lengths.append(len(found))
                offsets.append(len(numbers))
            at = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values, pa.int32())) for values in (numbers, tfs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tfs array<int>")


def _answer(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """``query`` (place in ``queries``), doc_id and score of the ``k`` best documents for each query's texts."""
    wanted = [sorted({t for text in texts for t in terms(text.encode())}) for _, texts in queries]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    counted = written(term_counts(docs, vocabulary), "term-counts")
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], dtype=np.int64)
    numbers = [np.array([vocabulary[t] for t in ts], dtype=np.int64) for ts in wanted]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([], dtype=np.int64)
        best = [(none, none)] * len(numbers)
        for table in blocks(batches, DOCS_AT_ONCE):
            ids, m = table["doc_id"].fill_null(NO_ID).to_numpy(), table["m"].to_numpy()
            held, tfs = table["terms"].combine_chunks(), table["tfs"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            index = Strata(ids, m, doc, held.flatten().to_numpy(), tfs.flatten().to_numpy().astype(np.int64), weights)
            best = [index.search(query, b, k) if len(query) else b for query, b in zip(numbers, best)]
        query = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        scores, ids = (np.concatenate([none, *[b[i] for b in best]]).astype(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    normaliser = F.expr(f"100 - 90 + (90 * n * {documents}L) div {max(total, 1)}L")
    strata = counted.where(F.size("terms") > 0).select("doc_id", normaliser.alias("m"), "terms", "tfs")
    ordered = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    return ordered.mapInArrow(visit, "query bigint, doc_id bigint, score bigint")


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined to tables of at least ``rows`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    Equal scores go by ascending doc_id, null ids last; documents without any
    of an item's terms are never listed. A null text has no terms. Items that
    share an id count as one with the terms of all of them, and repeated
    documents are listed as often as they stand there. Items are answered in
    blocks, so any number of them needs only one block's terms at a time.
    """
    texts = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    number = F.pmod(F.xxhash64("item_id"), F.lit(-(-texts.count() // QUERIES_AT_ONCE) or 1))
    answers = []
    for block in [r[0] for r in texts.select(number.alias("b")).distinct().collect()] or [0]:
        queries = [(r["item_id"], r["texts"]) for r in texts.where(number == block).collect()]
        named = docs.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = _answer(docs, queries, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        answers.append(written(top.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"), "answers"))
    return reduce(DataFrame.unionByName, answers)
