"""Prefix trees, spelling variants and page addresses against plain versions, on rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wildedge.llm import letters, prefixes, spelling, urls

TURNS = "conv_id long, turn long, role string, text string, extra string"


def plain_tree(convs):
    """Nodes by (conv_id, depth), walked one by one; ``convs`` maps ids to lists of role and text."""
    members, below = defaultdict(list), defaultdict(set)
    for i, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def under(node):
        parts = [under(child) for child in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return max(1, sum(p[0] for p in parts)), saved + sum(p[1] for p in parts)

    ends = {node: ",".join(str(i) for i in sorted(own) if len(convs[i]) == len(node)) for node, own in members.items()}
    return {(min(own), len(node)): (min(members[node[:-1]]) if node else None, len(own), len(below[node]), *under(node),
                                    hashlib.sha256(ends[node].encode()).hexdigest()) for node, own in members.items()}


def test_prefix_tree_equals_a_walk(spark):
    rng = random.Random(4)
    convs = {i: [(rng.choice(["user", "bot"]), "word " * rng.randrange(3)) for _ in range(rng.randrange(12))] for i in range(0, 60)}
    convs |= {i: [("user", "same start")] * 6 + [("bot", f"end {i % 7}")] * (i % 5) for i in range(100, 180)}
    convs |= {5000: [], 4096: [("user", "same start")] * 6, 9000: [("user", "same start")] * 6, 9001: [("", "")] * 40}
    rows = [(i, n, role or None, text or None, "x") for i, turns in convs.items() for n, (role, text) in enumerate(turns)]
    rows = [(i, None if n == 0 and i < 20 else n, *rest) for i, n, *rest in rows] + [(None, 1, "user", "no conversation", "x")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in convs] + [(None,)], "conv_id long")
    got = prefixes.prefix_tree(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len({(r["conv_id"], r["depth"]) for r in got}) == len(got)
    assert {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"])
            for r in got} == plain_tree(convs)
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 40)
    monkeypatch.setattr(letters, "LEAF_WORDS", 8)
    rng = random.Random(8)
    uses = Counter({"".join(rng.choice("abcñ☃") for _ in range(rng.randrange(3, 8))): rng.choice([1, 2, 3, 30, 400]) for _ in range(500)})
    uses |= {"aaaabbbb": 9000, "a" * 3000: 2, "a" * 3001: 20}
    rows = [(word, 0) for word, n in uses.items() for _ in range(n)] + [(None, 0), ("", 0), ("", 0)]
    got = {r["word"]: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long"), least_letters=4).collect()}
    words = {word: n for word, n in uses.items() if n >= 2 and len(word) >= 4}
    assert set(got) == set(words)
    forms = {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"], got[word]["form_n"]) == (
            n, len(others), forms[word], words.get(forms[word]))
    for word in words:
        end = word
        while forms[end]:
            end = forms[end]
        assert got[word]["root"] == end
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_longest_rule_for_an_address(spark):
    rules = {"com/": "allow", "b.com/en/": "block", "www.b.com/en/": "allow", "net": "block", "a.net/x": "allow"}
    rows = [("http://B.com/en/1?q", "b.com", "/en/1", "b.com/en/", "block"), ("x://www.b.com/en/#/", "www.b.com", "/en/", "www.b.com/en/", "allow"),
            ("http://ab.com/en/", "ab.com", "/en/", "com/", "allow"), ("http://b.com", "b.com", "", None, "allow"),
            ("http://a.net/xy", "a.net", "/xy", "a.net/x", "allow"), ("http://c.a.net?/x", "c.a.net", "", "net", "block"),
            (None, "", "", None, "allow"), ("b.com/en/", "", "", None, "allow"), ("", "", "", None, "allow"), ("a\n://É.org/é", "É.org", "/é", None, "allow")]
    pages = spark.createDataFrame([(i, row[0], None, 1) for i, row in enumerate(rows)], "page_id long, url string, html string, host int")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_pages(pages, rules).collect()}
    assert got == {i: row[1:] for i, row in enumerate(rows)}
    assert urls.judge_pages(pages.where("false"), rules).count() == 0
    with pytest.raises(ValueError):
        urls.RuleBook({"a/": "maybe"})


def test_reputations_equal_a_matrix_product(spark):
    rng = np.random.default_rng(2)
    links = {(f"h{a}", f"h{b}") for a, b in rng.integers(0, 12, (40, 2)) if a != b}
    seeds = [(f"h{i}", float(i == 1), 0.5 * (i == 2)) for i in range(10)]
    matrix = np.zeros((12, 12))
    for a, b in links:
        matrix[int(a[1:]), int(b[1:])] = 1
    want = []
    for way, start in ((matrix, [s[1] for s in seeds]), (matrix.T, [s[2] for s in seeds])):
        step = 0.85 * (way / np.maximum(way.sum(axis=1, keepdims=True), 1)).T
        mass = np.array([*start, 0, 0])
        total = mass.copy()
        for _ in range(6):
            mass = step @ mass
            total += mass
        want.append(total)
    got = urls.spread(spark.createDataFrame(seeds, "host string, trust double, distrust double"),
                      spark.createDataFrame(sorted(links), "host string, to string"), rounds=6).collect()
    found = {r["host"]: (r["trust"], r["distrust"]) for r in got}
    for i in range(12):
        assert found.get(f"h{i}", (0, 0)) == pytest.approx((want[0][i], want[1][i]))


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    link = "<a HREF = 'https://bad.org/x?y'>see</a> <a href=//bad.org>again</a> <a href='/own'>own</a>"
    rows = [(i, f"http://bad.org/{i}", None) for i in range(30)] + [(50, "http://farm.org/", link), (51, "http://clean.org/", "<a href=http://clean.org/2>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_pages(pages, {"bad.org/": "block"}).collect()}
    assert got == {**dict.fromkeys(range(30), "block"), 50: "block", 51: "allow"}
