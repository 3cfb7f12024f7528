from __future__ import annotations

import math
import os
import random
import re
import textwrap
import zlib
from array import array
from collections import defaultdict

import pytest
from conftest_llm import ODD
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitseq.llm import decontaminate, html_text, licences, packing, quality, toxicity, urls

FOLDER = os.environ["TOKENIZER_DIR"]


def test_packing_gives_every_token_one_place(spark, corpus):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["the", "cat's", "Über", "1234", "a  b", "\n", "<|endoftext|>", "!?"]) for _ in range(rng.choice([1, 9, 700, 3000])))) for i in range(60)]
    rows = packing.pack_documents(corpus([*texts, (70, None), (71, "")]), f"{FOLDER}/byte_bpe_50k.tiktoken").collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in [*texts, (70, None), (71, "")]}
    places, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.doc_id].append((r.start, r.length))
        bins[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(array("I", want[r.doc_id][r.start : r.start + r.length]).tobytes())
    for pieces, size in [(places[i], len(ids)) for i, ids in want.items()] + [(b, None) for b in bins.values()]:
        ends = [0]
        for start, length in sorted(pieces):
            assert start == ends[-1] and length > 0
            ends.append(start + length)
        assert ends[-1] == size if size else ends[-1] <= 1024
    assert packing.pack_documents(corpus(ODD).where("false"), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
    assert len({(r.doc_id, r.start) for r in packing.pack_documents(corpus(ODD), f"{FOLDER}/byte_bpe_50k.tiktoken").collect() if r.start == 0}) == 6


def test_leaks_allow_a_few_edits_and_no_more(spark, corpus):
    item = "what is the boiling point of water at the top of the highest mountain on earth in winter"
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    allowed = int(len(item) * decontaminate.EDITS)
    docs = {10: f"Before. {item.upper()}\n after", 11: item.replace("boiling", "boilin").replace("top", "tip"), 12: item[: len(item) // 2], 13: "x" + item[: -allowed - 2] + "#" * 40, 14: "too short", 15: "too short a text", 16: None, 17: item.replace(" ", "\n ")}
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.benchmark_leaks(corpus(docs), bench).collect()}
    assert found == {(10, 1, 0), (11, 1, 2), (14, 3, 0), (17, 1, 0)}
    assert {r.doc_id for r in decontaminate.without_leaks(corpus(docs), bench).collect()} == {12, 13, 15, 16}
    assert decontaminate.benchmark_leaks(corpus(docs), bench.where("false")).count() == 0


def test_short_items_are_found_inside_texts_as_whole_words(spark, corpus):
    bench = spark.createDataFrame([(1, "What is two plus two, son?"), (2, "one more try"), (3, "")], "item_id bigint, text string")
    docs = {10: "He asked: what is two\nplus two, son? Four.", 11: "What is two plus ten, son?", 12: "one more tryst", 13: "someone more try", 14: "just one more try", 15: "one more try", 16: "everyone more tryst. One more try!"}
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.benchmark_leaks(corpus(docs), bench).collect()}
    assert found == {(10, 1, 0), (14, 2, 0), (15, 2, 0), (16, 2, 0)}


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div id="page"><article><h1>Title &amp; more</h1><p>First <b>bold</b><br>line<p>Second &lt;3</p><form>mail</form><ul><li>one<li>two</ul></article>
      <div class="comments"><p>%s</p></div></div><div class="cookie-notice">We use cookies</div><footer>&copy; us</footer>""" % ("a reader's long comment " * 40)
    assert html_text.main_text(page) == "Title & more\n\nFirst bold line\n\nSecond <3\n\none\n\ntwo"
    assert [html_text.main_text(t) for t in (None, "", "<p></p>", "just text", "<p>a<p>b")] == ["", "", "", "just text", "a\n\nb"]
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_boilerplate_with_omitted_end_tags_ends_where_other_elements_do():
    assert html_text.main_text('<p class="notice">Note<p>First<p>Second') == "First\n\nSecond"
    assert html_text.main_text('<ul><li>One<li class="share">Share</ul><p>After') == "One\n\nAfter"
    assert html_text.main_text('<div><div class="share">Share<div>it</div></div><p>After the buttons</div>') == "After the buttons"
    assert html_text.main_text("<head><title>T</title><meta name=a><body><p>Text") == html_text.main_text("<head><title>T</title>\nText") == "Text"


def test_names_that_only_mention_boilerplate_keep_their_text():
    text = "A sentence of the article. " * 9
    for name in ("layout no-sidebar", "has-comments", "sidebar", "left-sidebar"):
        assert html_text.main_text(f'<div class="{name}"><div class="entry-header"><h1>Title</h1></div><p>{text}</div>') == f"Title\n\n{text.strip()}"
        assert html_text.main_text(f'<div class="{name}"><article><p>Short</article></div><div class="comment-list"><p>{text}</div>') == "Short"
    for name in ("cookie-notice", "site-footer", "x related-posts", "comment-12", "widget_text"):
        assert html_text.main_text(f'<div><p>{text}<div class="{name}">Around it</div></div>') == text.strip()


def test_text_is_taken_from_every_dense_part_of_the_body():
    texts = [f"{i} " + "words of one paragraph " * 13 for i in range(13)]
    section = lambda some: "<section>" + "".join(f"<p>{t}</p>" for t in some) + "</section>"
    links = "<div><h3>More</h3>" + "<p><a href=/>Link</a></p>" * 5 + "</div>"
    page = f"<body><h1>Title</h1><p>By me</p>{section(texts[:6])}{links}{texts[6]}{section(texts[7:])}</body>"
    assert html_text.main_text(page).split("\n\n") == ["Title", *(t.strip() for t in texts)]


def test_url_rules_and_models(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/"), ("block", "net", "/es/")]
    named = [("http://A.Bad.com/en/1?x", "bad.com/en/"), ("https://www.bad.com/en/1", "www.bad.com/en/"), ("https://x.com", None), ("https://x.com/#/en/", "com/"), ("notbad.com/en/", None), (None, None), ("x://q.net/es/?://a.com/", "net/es/"), ("x://q.net/ES/", None)]
    learn = [(f"http://good{i}.com/read/{i}", "com/") for i in range(80)] + [(f"http://spam{i}.net/es/win{i}", "net/es/") for i in range(80)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(named + learn)] + [(900, "http://good7.org/read/5"), (901, "http://spam3.org/es/win9")], "page_id bigint, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(len(named))] == [rule for _, rule in named]
    assert (got[0].host, got[0].path, got[4].host, got[5].path) == ("a.bad.com", "/en/1", "", "")
    assert got[900].verdict == "allow" and got[901].verdict == "block" and got[0].verdict == "block" and got[5].verdict in ("allow", "block")
    assert urls.judge_urls(pages.where("false"), rules).count() == 0


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places, seen, again = defaultdict(list), set(), 0
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_word_statistics_equal_brute_force(corpus):
    rng = random.Random(6)
    docs = [(i, "".join(rng.choice(["a ", "b ", "cé ", "$ ", "\n", "\t", "\u00a0", "d|"]) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    got = quality.word_statistics(corpus(docs).select("doc_id", "text")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: statistics(t) for i, t in docs}


def test_outliers_go_and_ordinary_documents_stay(spark, corpus):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    docs = {i: " ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for i in range(200)}
    junk = {i: " ".join(w + "$%" for w in docs[i].split()) for i in range(20)}
    judged = {r.doc_id: r for r in quality.judge_documents(corpus([*{**docs, **junk}.items(), (900, None), (901, "few words")])).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {*junk, 900, 901}
    assert judged[900].base_failed and not judged[5].base_failed
    assert quality.judge_documents(corpus(ODD)).count() == len(ODD) and quality.judge_documents(corpus(ODD).where("false")).count() == 0


def test_licence_notices(corpus):
    docs = {1: "text\nReleased under the MIT license\nmore", 2: "Licensed under CC BY-NC 4.0.", 3: "the license plate was released under the bridge", 4: None, 5: "", 6: "This work is licensed under the GNU General Public License, version 3.\n" * 2}
    got = {r.doc_id: (r.n_notices, r.licences, [n.line for n in r.notices]) for r in licences.scan_licences(corpus(docs)).collect()}
    assert got == {1: (1, ["MIT"], [1]), 2: (1, ["CC-BY-NC-4.0"], [0]), 3: (0, [], []), 4: (0, [], []), 5: (0, [], []), 6: (2, ["GPL-3.0"], [0, 1])}


def test_wrapped_licence_notices(corpus):
    grant, condition, warranty = licences.TEMPLATES["MIT"][2:]
    wrapped = lambda text, sign="": "\n".join(sign + line for line in textwrap.wrap(text, 78 - len(sign)))
    rest = " IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."
    parts = ["MIT License", "Copyright (c) 2020 Somebody", wrapped(grant), wrapped(condition), wrapped(warranty + rest)]
    starts = lambda joint: [joint.join(parts[:i]).count("\n") + joint.count("\n") for i in (2, 3, 4)]
    docs = {1: "\n\n".join(parts), 2: "\n".join(parts), 3: "import os\n" + wrapped(" ".join(licences.TEMPLATES["GPL-3.0"][1:]), " * ") + "\ncode()", 4: wrapped(grant)[:150], 5: "End.\n" + licences.TEMPLATES["GPL-3.0"][0]}
    got = {r.doc_id: (r.licences, [n.line for n in r.notices]) for r in licences.scan_licences(corpus(docs)).collect()}
    assert got == {1: (["MIT"], starts("\n\n")), 2: (["MIT"], starts("\n")), 3: (["GPL-3.0"], [1]), 4: ([], []), 5: (["GPL-3.0"], [1])}


def test_clauses_weigh_scope():
    grammar = toxicity.Grammar({"idiot": 2.0})
    weigh = lambda text: grammar.clause(text.split())
    assert weigh("you idiot") > weigh("an idiot") > weigh("he is not an idiot") > 0 == weigh("he will kill time".replace("he", "it"))
    assert weigh("she said you idiot") < weigh("you idiot") and weigh("i will kill you") > 0


def test_composed_scopes_equal_their_parts():
    rng = random.Random(4)
    for _ in range(300):
        states, state = [0, 0, 0], (0, 0, 0)
        for symbol in rng.choices(["", "not", "report", "target"], k=12):
            parts = list(zip((toxicity.NEGATION, toxicity.REPORTED, toxicity.AIMED), states))
            moves, factor = toxicity.SCOPES[state]
            assert factor == pytest.approx(math.prod(part[s][1] for part, s in parts))
            states = [part[s][0].get(symbol, part[s][0][""]) for part, s in parts]
            state = moves.get(symbol, moves[""])
            assert state == tuple(states)


def test_insults_after_any_sign_count_in_texts_of_any_length():
    grammar = toxicity.Grammar({"idiot": 2.0})
    finder = grammar.finder()
    for sign in "\"'‘’“”„«»()[]{}*_>\t\r\n-–—,.!?;:¡¿\u00a0/#…&~|+=@7😀":
        short = f"so{sign}idiot"
        assert grammar.matched(short, finder) == grammar.matched(f"{short} {'and more ' * 20}", finder) > 0, sign


def test_contracted_negations_weaken_insults():
    grammar = toxicity.Grammar({"idiot": 2.0})
    weigh = lambda text: grammar.matched(text, grammar.finder())
    for no in ("aren't", "aren’t", "AREN'T", "don't", "won't"):
        assert weigh(f"you {no} an idiot") == weigh("you not an idiot") < weigh("you are an idiot")
    assert weigh("tu es l'idiot") == weigh("tu es l’idiot") == weigh("tu es 'l idiot'") > weigh("l'idiot") > 0


def test_toxicity_learns_unseen_insults(spark, corpus):
    # Invented words stand for insults.
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(400)]
    toxic = {i: i % 4 == 0 for i in range(400)}
    docs = {i: " ".join(rng.choice(words) for _ in range(60)) + (". you zorgu" + rng.choice(["k", "kel", "bat"]) + "! " if bad else "") for i, bad in toxic.items()}
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in toxic.items() if i < 300], "doc_id bigint, toxic int")
    grammar = toxicity.fit(corpus(docs), labels)
    scores = {r.doc_id: r.s for r in corpus([*docs.items(), (900, None), (901, "")]).select("doc_id", toxicity.toxicity(grammar, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == bad for i, bad in toxic.items()) and scores[900] == scores[901] < 0.3
    assert toxicity.fit(corpus(docs), labels.where("false")).insults == toxicity.SEED_INSULTS


@pytest.mark.parametrize("item,text,want", [("abc", "xxabcxx", 0), ("abc", "xxabxx", 1), ("abc", "", 3), ("abc", "zzz", 3)])
def test_best_match(item, text, want):
    assert decontaminate.best_match(item, text) == want


def test_a_very_long_text_of_different_words_repeats_nothing(spark):
    words = spark.range(1).select(F.expr("concat_ws(' ', transform(sequence(1, 2000000), i -> hex(i)))").alias("text"), F.lit(1).alias("doc_id"))
    found = quality.word_statistics(words).first()
    assert (found.n_words, found.n_repeat_words) == (2_000_000, 0)
