from __future__ import annotations

import random
import re

import xxhash
from conftest_llm import ODD
from pyspark.sql import functions as F

from pitseq.llm import simhash
from pitseq.llm.components import connected_components


def slow_fingerprint(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def components(values: list[int], linked) -> dict[int, int]:
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_follow_their_definition(spark, corpus):
    texts = dict(enumerate(["The cat sat on the mat", "THE CAT", "a", "É è é, ça va\u00a0bien? oui", "x y z " * 200, "", None]))
    got = {r.doc_id: r.fp for r in corpus(texts).select("doc_id", simhash.fingerprints(F.col("text"), 3).alias("fp")).collect()}
    assert got == {i: slow_fingerprint(t, 3) for i, t in texts.items()}


def test_links_connect_exactly_what_is_within_the_radius(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {s ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for s in seeds for _ in range(12)}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")
    want = components(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    for limit in (3, 4096):  # a low limit splits nearly every shard again
        roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table, 2, limit)).collect()}
        assert {v: roots.get(v, v) for v in values} == want


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100), (203, 201), (201, 203), (203, 202)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 202: 201, 203: 201}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_odd_rows_and_empty_tables(spark, corpus):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(corpus(ODD), 3, 2).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (None, None)} == found
    kept = simhash.keep_one_each(corpus(ODD), 3, 2)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5]
    assert simhash.near_duplicates(corpus(ODD).where("false"), 3, 2).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(corpus):
    texts = [(1, "one text that stands here twice"), (2, "one text that stands here twice"), (2, "another text with words of its own"), (None, "nobody numbered these two rows"), (None, "nobody numbered these two rows"), (None, "one text that stands here twice")]
    kept = simhash.keep_one_each(corpus(texts), 3, 2).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[3][1]), (1, texts[0][1]), (2, texts[2][1])]
