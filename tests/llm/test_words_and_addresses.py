"""Spelling variants, source divergence and judged addresses against plain versions."""

import collections
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm.divergence import source_divergence
from riskloom.llm.spelling import count_runs, group_spellings
from riskloom.llm.url_filter import Rule, judge_urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts in three languages; words differ by few letters."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abéÿÉ", k=rng.randint(4, 8))) for _ in range(300)] + ["Éa", "x1y", "語彙", "ab語彙"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None]))
            for i in range(300)]
    rows += [(1000, None, "en", "quiet"), (1001, "", "fr", "one"), (1002, "aaa bbb", "fr", "two"), (None, "aaaaa aaaaa", "it", "x"),
             (1003, "long" + "ab " * 500_000, "de", "a")] + [(1004, "again again", "it", "y")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n", F.lit("extra")).repartition(4).cache()


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


@pytest.mark.parametrize("box_words", [20_000, 25])
def test_spelling_variants_equal_all_edits(docs, box_words):
    found = collections.Counter()
    for row in docs.collect():
        for run, n in collections.Counter(re.findall("[A-Za-z\u00C0-\u00FF]+", row.text or "")).items():
            for _ in range(n):
                run = run.translate(LOWER)
                crc = zlib.crc32(f"{row.doc_id}:{run}".encode())
                at = crc % len(run)
                found[run[:at] + run[at + 1:] if crc % 7 == 0 and row.doc_id is not None else run] += 1
    words = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    letters = set("".join(words))
    expected = {}
    for w, n in words.items():
        near = [x for x in edits(w, letters) if x in words]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        expected[w] = (best if best and words[best] >= 2 * n else None, n, len(near))
    counted = count_runs(docs, typo_every=7, min_letters=5).filter("n >= 3")
    got = group_spellings(counted, box_words=box_words).collect()
    assert len(got) == len(words) > 200 and {r.word: (r.form, r.n, r.n_near) for r in got} == expected
    for row in got:
        root = row.word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root and row.form_n == words.get(row.form)
    assert group_spellings(counted.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"block_sources": 2, "block_terms": 30}])
def test_divergence_equals_all_pairs(docs, sizes):
    uses, docs_with = collections.defaultdict(collections.Counter), collections.Counter()
    for row in docs.collect():
        lang = row.lang or ""
        terms = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (row.text or "").translate(LOWER))
        uses[lang, row.source or ""].update(terms)
        docs_with.update((lang, t) for t in set(terms))
    expected = set()
    for lang in {k[0] for k in uses}:
        kept = [t for (l, t), n in docs_with.items() if l == lang and n >= 3]
        groups = {s: [c[t] for t in kept] for (l, s), c in uses.items() if l == lang}
        shares = lambda counts: [1 + 10**9 * (c + 1) // (sum(counts) + len(kept)) for c in counts]
        whole = shares([sum(c) for c in zip(*groups.values())])
        for source, counts in groups.items():
            p = shares(counts)
            pairs = [(-sum((x - y)**2 // y for x, y in zip(p, shares(c))), s.encode()) for s, c in groups.items() if s != source]
            terms = [(-((x - y)**2 // y), t.encode()) for t, n, x, y in zip(kept, counts, p, whole) if n and x > y]
            expected |= {(lang, source, part, item.decode(), -value, rank) for part, rows in (("pair", pairs), ("term", sorted(terms)[:20]))
                         for rank, (value, item) in enumerate(sorted(rows), 1)}
    got = source_divergence(docs, top_terms=20, **sizes).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert source_divergence(docs.limit(0)).count() == 0


RULES = [Rule.parse(allow, text) for allow, text in ((True, "org/"), (False, "site.org/a"), (True, "site.org/a/b"), (False, "com/"))]


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    """Invented addresses: those below com carry many numbers and parameters, those below org none."""
    rng = random.Random(5)
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = [(f"https://{name()}.com/{rng.randrange(10**9)}?a={rng.randrange(999)}&b=7&c=1", "block") for _ in range(400)]
    rows += [(f"https://{name()}.org/{name()}/{name()}", "allow") for _ in range(400)]
    rows += [(f"http://{name()}.net/{rng.randrange(10**9)}?a={rng.randrange(999)}&b=7&c=1", "block") for _ in range(60)]
    rows += [(f"http://{name()}.net/{name()}/{name()}", "allow") for _ in range(60)]
    table = spark.createDataFrame([(i, *row, "extra") for i, row in enumerate(rows)], "page_id long, url string, truth string, host string")
    got = judge_urls(table, RULES).join(table.select("page_id", "truth"), "page_id").collect()
    ruled, judged = [r for r in got if r.rule], [r for r in got if not r.rule]
    assert len(ruled) == 800 and all(r.verdict == r.truth for r in ruled)
    assert len(judged) == 120 and sum(r.verdict == r.truth for r in judged) >= 108


def test_odd_addresses(spark):
    urls = ["http://X.Site.ORG/a/b?q=/a", "http://site.org/a#x", "http://notsite.org/a", "http://site.org", "site.org/a", None, "",
            "a://b://c/d", "http://org/?x", "http://É.Com/" + "y/" * 100_000, "http://site.org/a#x"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path[:9], r.rule) for r in got] == [
        ("x.site.org", "/a/b", "site.org/a/b"), ("site.org", "/a", "site.org/a"), ("notsite.org", "/a", "org/"), ("site.org", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("b:", "//c/d", None), ("org", "/", "org/"), ("É.com", "/y/y/y/y/", "com/"),
        ("site.org", "/a", "site.org/a")]
    unlabelled = judge_urls(spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string"), RULES).collect()
    assert [(r.rule, r.verdict, r.blocked_score) for r in unlabelled] == [(None, "allow", 0.0)]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
