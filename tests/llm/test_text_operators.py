"""Packing, near duplicates, main text, archives and the class model against plain versions."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import class_lm, main_text, packing, shingle_join, warc
from riskloom.llm.components import connected_components

WORDS = "the a of red blue green stone river walks over under bright old small".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, odd white space, null, empty, one long."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) + "." for _ in range(60)]
    texts += texts[:5] + [t + " extra" for t in texts[5:25]] + [None, "", " \n\t", "One", "one", "a  b\n c", "é　ü x"]
    texts.append(". ".join(" ".join(rng.choices(WORDS, k=9)) for _ in range(900)))
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles string").repartition(3).cache()


def test_components_take_the_smallest_node(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)]
    leader = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in range(60):
        for a, b in links:
            if a != b:
                leader[a] = leader[b] = min(leader[a], leader[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(leader) and dict(map(tuple, got)) == leader


@pytest.mark.parametrize("width, percent, tile_shingles", [(3, 90, 2_000_000), (5, 80, 2_000_000), (2, 70, 300)])
def test_near_duplicates_equal_all_pairs(docs, width, percent, tile_shingles):
    sets = {}
    for row in docs.collect():
        words = words_of(row.text)
        sets[row.doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in range(10):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = shingle_join.near_duplicates(docs, width=width, percent=percent, tile_shingles=tile_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_meet_through_a_row_without_id(spark):
    text = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(10, text(1, 21)), (None, text(2, 22)), (11, text(4, 24)), (12, text(50, 60)), (None, text(70, 90)), (None, text(71, 90)), (None, None)]
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=80).collect()
    assert sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in got), key=str) == sorted([
        (10, 20, 10), (0, 20, 10), (11, 20, 10), (12, 10, 12), (0, 20, None), (0, 19, None), (0, 0, None)], key=str)


def test_near_duplicates_of_nothing(docs):
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, window=64, costs=packing.Costs(0, 2), block_tokens=500).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist() == ids
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        length = int(own.length.sum())
        assert length <= 64
        padding += 0 if length & (length - 1) == 0 else 64 - length
    assert padding < 0.05 * pieces.length.sum()


def test_written_out_tokens_take_their_id():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up for the test: the end token inside texts, at their edges, twice, and torn between two texts.
    texts = ["a river <|endoftext|> a stone", "<|endoftext|><|endoftext|>", "", "old  <|endoftext|>\n", "green <|endof", "text|> walks"]
    parts = [t.encode() for t in texts]
    ids, lengths = packing.WordTokenizer(path).encode(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(200):
        places, fees = np.cumsum(rng.integers(1, 9, 12)), rng.integers(0, 4, 12)
        cost = {0: 0}
        for at, fee in zip(places.tolist(), fees.tolist()):
            cost[at] = min(c + 8 - (at - i) + fee for i, c in cost.items() if at - i <= 8)
        cuts = packing.choose_cuts(places, fees, 8).tolist()
        fee = dict(zip(places.tolist(), fees.tolist()))
        assert sum(8 - (b - a) + fee[b] for a, b in zip([0, *cuts], cuts)) == cost[int(places[-1])]


# Invented pages with everything around the article that must not be in the text. The labelled ones
# show what their classes mean; the other has no element that marks its text.
LABELLED = """<html><body><header>Our site</header><nav class="menu"><ul><li><a href="/">Home</a></li><li>All news of today</li></ul></nav>
<div class="rail"><p>Read also what others read</p></div><article class="post"><h1>Title {0}</h1><p>{1}</p><div class="ad">Buy now</div>
<p>{1}</p></article><div class="ad">Buy this and that now</div><div class="talk"><p>I liked it very much indeed</p></div><footer>Site</footer>"""
PAGE = """<html><head><title>Site</title><script>var a = "</p>";</script></head><body><p>We use cookies here.</p><header>Our site</header>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav><div id="content"><h1>A   river &amp; a stone</h1>
<p>First <b>bold</b><br>line.<p>Second &lt;line&gt; of the article.</p><div class="ad">Buy this now</div>
<p>Third.</p></div><div class="talk"><p>I liked it very much indeed</p></div><footer>&copy; Site</footer>"""
PAGE_TEXT = "A river & a stone\n\nFirst bold line.\n\nSecond <line> of the article.\n\nThird."
ARTICLE = "<p>A river runs under the bridge.</p><h2 class=\"section-header\">Stones</h2><p>A stone lies there.</p>"
ARTICLE_TEXT = "A river runs under the bridge.\n\nStones\n\nA stone lies there."


@pytest.fixture(scope="module")
def weights():
    counts = collections.defaultdict(lambda: (0, 0))
    for i in range(40):
        for sign, inside, outside in main_text.count_places(LABELLED.format(i, "red stone " * (5 + i))):
            counts[sign] = (counts[sign][0] + inside, counts[sign][1] + outside)
    return main_text.Weights(dict(counts))


def test_main_text(spark):
    labelled = [(100 + i, "u", LABELLED.format(i, "red stone " * (5 + i))) for i in range(40)]
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "v", "plain &eacute; text"), *labelled],
                                 "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert [got[i] for i in (1, 2, 3, None)] == [PAGE_TEXT, "", "", "plain é text"]
    for i in range(40):
        words = " ".join(["red stone"] * (5 + i))
        assert got[100 + i] == f"Title {i}\n\n{words}\n\n{words}"


def test_main_text_needs_weights_and_region(weights, monkeypatch):
    assert main_text.main_text(PAGE, weights) == PAGE_TEXT
    unlearned = main_text.main_text(PAGE, main_text.Weights({}))
    assert "Buy this now" in unlearned and "I liked it" in unlearned
    monkeypatch.setattr(main_text, "best_region", lambda scores: (0, len(scores)))
    assert main_text.main_text(PAGE, weights) == "We use cookies here.\n\n" + PAGE_TEXT


@pytest.mark.parametrize("page", ['<div class="site has-sidebar"><article>{}</article></div>', '<div class="page no-comments">{}</div>',
                                  '<div><div class="rail-free"><main>{}</main></div></div>', "<table><tr><td>{}</table>", "{}"])
def test_names_of_what_surrounds_a_page_lose_no_article(weights, page):
    for learned in (weights, main_text.Weights({})):
        assert main_text.main_text(page.format(ARTICLE), learned) == ARTICLE_TEXT


@pytest.mark.parametrize("element", ["<svg-icon></svg-icon>", "<title-bar>", "<select-box></select-box>", "<svg/>",
                                     '<svg class="a>b" />', "<svg><title>Not text</title></svg>"])
def test_main_text_goes_on_after(element):
    page = f"<article><p>A river runs.</p>{element}<p>A stone lies there.</p></article>"
    assert main_text.main_text(page, main_text.Weights({})) == "A river runs.\n\nA stone lies there."


def test_lists_and_tables_of_an_article_stay(weights):
    menu = "<nav><ul>" + "<li><a>Home and more</a></li>" * 30 + "</ul></nav>"
    page = (f"<body>{menu}<article><p>What to bring:</p><ul><li><p>A red stone</p></li><li>A blue stone</li></ul>"
            f"<table><tr><td>Small</td><td>Bright</td></tr></table><p>Walk over the bridge.</p></article>{menu}</body>")
    for learned in (weights, main_text.Weights({})):
        assert main_text.main_text(page, learned).split("\n\n") == [
            "What to bring:", "A red stone", "A blue stone", "Small", "Bright", "Walk over the bridge."]
    assert main_text.main_text('<body><ul class="menu"><li>Home</li></ul><p>A stone.</p>', weights) == "A stone."


def test_best_region():
    rng = random.Random(5)
    for _ in range(200):
        scores = [(-rng.random(), rng.uniform(-2, 3)) for _ in range(9)]
        total = lambda a, b: sum(t + w for t, w in scores[a:b]) - (scores[a][0] if a < b else 0)
        a, b = main_text.best_region(scores)
        assert math.isclose(total(a, b), max([0] + [total(i, j) for i in range(9) for j in range(i + 1, 10)]), abs_tol=1e-9)


def test_archive_round_trip(spark):
    pages = [(i, f"http://www.host{i % 3}.example/p {i}?q=1", "<p>é\r\n\r\n</p>" * (i % 4) * 9) for i in range(40)]
    pages += [(40, None, None), (41, "http://[bad", "x" * 100), (42, "http://a.b", "x" * 99), (43, "http://a.b", "x" * 99)]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    first, expected = {}, {}
    for i, _, html in pages:
        payload = (html or "").encode()
        owner = first.setdefault(payload, i) if len(payload) >= 100 else i
        expected[i] = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if owner == i else "revisit",
                       None if owner == i else owner)
    assert {r.page_id: tuple(r)[1:5] for r in got} == expected and len(got) == len(pages)


def test_class_model_counts_and_gain(docs):
    learned = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    got = {r.doc_id: r for r in class_lm.score_documents(docs, class_lm.fit_classes(docs.filter(learned), n_classes=8)).collect()}
    texts = {r.doc_id: words_of(r.text) + ["\n"] for r in docs.collect()}
    counts = collections.Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(counts.values())
    for i, text in texts.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text), abs_tol=1e-6)
        assert got[i].score < 0
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


@pytest.mark.parametrize("common_share", [class_lm.COMMON_SHARE, class_lm.OWN_SHARE])
def test_rare_words_are_classed_by_their_neighbours(spark, monkeypatch, common_share):
    monkeypatch.setattr(class_lm, "COMMON_SHARE", common_share)
    # Invented words, each seen once and all with one ending: some stand where "town" does, the others where "red" does.
    frames = ("we walked to {} yesterday", "a very {} stone fell")
    texts = [(i, frames[i % 2].format(f"x{i}ing" if i % 4 < 2 else ("town", "red")[i % 2])) for i in range(12_000)]
    model = class_lm.fit_classes(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), n_classes=12)
    asked = [(i, frames[i // 2].format(f"x{100 + i % 2}ing")) for i in range(4)]
    got = {r.doc_id: r for r in class_lm.score_documents(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert all(r.n_known == r.n_tokens for r in got.values())
    assert got[0].score > got[1].score + 1 and got[3].score > got[2].score + 1
