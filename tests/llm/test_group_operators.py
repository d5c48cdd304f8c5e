"""Near-duplicates, neighbours, mixing, archives, quotes and packing against plain versions."""

import gzip
import os
import random
import zlib
from collections import Counter
from hashlib import md5, sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wildedge.llm import darts, mixing, neardup, neighbours, packing, quotes, warc
from wildedge.operators.components import components


def classes_by_links(ids, links):
    """Smallest id of the component of each id."""
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = classes_by_links({i for link in links for i in link} - {200}, [x for x in links if x != (200, 200)])
    assert set(got) == set(want)
    assert len(set(zip(got.values(), (want[i] for i in got), strict=True))) == 3


def test_dart_signatures_estimate_weighted_similarity():
    elements = darts.mix(np.arange(300, dtype="uint64"))
    a, b = np.arange(300) % 5 + 0.5, np.arange(300) % 3 + 0.25
    got = darts.signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 300), 2, 4000)
    assert abs((got[0] == got[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):  # invented texts with copies of which a few words differ
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 60, 150]))]
        for changes in (0, 0, 1, 2, 4, 7)[:rng.randrange(1, 7)]:
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One two", "one  TWO", "w1"]
    sets = [set(darts.shingles(t)[0].tolist()) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id long")
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    want = classes_by_links(range(len(texts)), links)
    assert got == want
    assert {r["doc_id"] for r in neardup.first_of_each(docs).collect()} == set(want.values())


def test_near_duplicates_without_doc_id(spark):
    rows = [(7, "one two three"), (None, "One two three"), (5, "one two  three"), (None, "only here"), (None, "twice"), (None, "twice"), (9, "nine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in neardup.near_duplicates(docs).collect()]
    assert len(got) == len(rows)
    assert {r for r in got if r[0]} == {(5, 5), (7, 5), (9, 9)}
    made = [c for i, c in got if i is None]
    assert None not in made and made.count(5) == 1 and len(set(made)) == 3
    kept = sorted(r["text"] for r in neardup.first_of_each(docs).collect())
    assert kept == ["nine", "one two  three", "only here", "twice"]


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[7:60] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3080, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(neighbours.build_index(table, shard_rows=1000), table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert sorted(found) == list(range(1, 21))
        assert all(score == pytest.approx(scores[i]) for i, score in found.values())
        hits += len({i for i, _ in found.values()} & set(best))
    assert hits >= 0.95 * 20 * len(got)


def test_neighbours_of_very_different_lengths(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 24)) * 1e25
    vectors[3] *= 1e4
    vectors[100:200] *= 1e-30
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = 0
    for r in neighbours.every_nth_neighbours(table).groupBy("query_id").agg({"vec_id": "collect_set"}).collect():
        scores = vectors @ (vectors[r[0]] / np.abs(vectors[r[0]]).max())
        scores[r[0]] = -np.inf
        hits += len(set(r[1]) & set(np.argsort(-scores, kind="stable")[:20].tolist()))
    assert hits >= 0.95 * 20 * 75


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 50)), min_size=1, max_size=40), st.integers(0, 99))
def test_pivot_keeps_the_total(rows, seed):
    share, size = np.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows])
    before = (share * size).sum()
    left = mixing.pivot(share, size, np.random.default_rng(seed))
    assert (share * size).sum() == pytest.approx(before, abs=1e-5)
    assert all(s in (0, 1) for i, s in enumerate(share) if i != left)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randrange(200)) for i in range(6000)]
    rows += [(6000, "empty", None), (6001, "empty", ""), (5, "a", "w w"), (5, "a", "w w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs).toPandas()
    assert len(got) == len(rows)
    assert (got["taken"] <= 3 * got["size"]).all()
    total = got["size"].sum()
    for _, own in got.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= max(20, 0.001 * total)
    again = mixing.mix(docs.repartition(7)).toPandas()
    order = ["doc_id", "size", "copies"]
    assert got[order].sort_values(order).to_numpy().tolist() == again[order].sort_values(order).to_numpy().tolist()
    assert mixing.share_out([10, 10, 100], [1, 2, 3], 120, 3) == [22.5, 30.0, 67.5]


def test_archives_round_trip(spark, scratch):
    page = "<p>a\r\n\r\nWARC/1.1\r\n\r\né\U0001f600</p>" * 5
    rows = [(3, "http://x/ y\n", page), (1, None, page), (2, "u", page), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch}/whole")
    index = warc.normalise(spark, f"{scratch}/whole", f"{scratch}/members").toPandas()
    assert len(index) == 7
    for entry in index.itertuples():  # every record can be taken out alone
        with open(f"{scratch}/members/{entry.archive}", "rb") as archive:
            archive.seek(entry.offset)
            assert entry.record_id.encode() in gzip.decompress(archive.read(entry.length))
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/members").collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(data), sha256(data).hexdigest())
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), **{i: ("response", None) for i in (4, 5, 6, 7)}}


def test_messages_thread_by_quotes(spark):
    rows = [(1, "user", "Hello there"), (2, "bot", "The user wrote:\n> hello   THERE\nGood day"),  # invented turns
            (3, "user", "> > Hello there\n> Good day\nBye"), (4, "user", "> never said\nWhat?"), (5, "user", None), (6, "user", ""),
            (7, "a", "> pong\nping"), (8, "b", "> ping\npong"), (9, "c", "> pong\n> \nme too"), (9, "c", "> pong\n> \nme too")]
    got = {r["message_id"]: r for r in quotes.thread(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r["conversation_id"], r["depth"], r["parent_id"]) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (5, 0, None), 6: (6, 0, None),
        7: (7, 0, None), 8: (7, 1, 7), 9: (7, 2, 8)}
    assert got[3]["text"] == "Bye"


def parents(spark, rows):
    found = quotes.thread(spark.createDataFrame([(i, "user", text) for i, text in rows], "message_id long, role string, text string"))
    return {r["message_id"]: r["parent_id"] for r in found.collect()}


def test_partial_quotes_find_their_message(spark):
    rows = [(1, "First point.\n\nSecond point\nover two lines.\n\nThanks"), (2, "Another matter.\n\nThanks"),  # invented turns
            (3, "> Second point over\n> two lines.\n\nAgreed"), (4, "> Another matter.\n> \n> Thanks\n> [...]\nSure"),
            (5, "> First point.\n> over two lines.\n> Another matter.\nBoth")]
    rows += [(i, f"Note {i}\nThanks") for i in range(10, 40)] + [(50, "> Note 33\n> Thanks\n> (cut)\nOk")]
    got = parents(spark, rows)
    assert {i: got[i] for i in (1, 2, 3, 4, 5, 50)} == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 50: 33}


def plain_parent(quoted, said):
    """Looks through all messages for those with the passages that only one has, or else the rarest together."""
    holders = {p: {i for i, own in said.items() if p in own} for p in quoted}
    votes = Counter(min(found) for found in holders.values() if len(found) == 1)
    if votes:
        return min(votes, key=lambda i: (-votes[i], i))
    left = set(said)
    for _, _, p in sorted((len(found), md5(p.encode()).digest(), p) for p, found in holders.items() if found):
        left = left & holders[p] or left
    return min(left) if any(holders.values()) else None


def test_common_passages_find_the_message_that_has_them_together(spark):
    rng = random.Random(6)
    common = [f"common{c}" for c in "abcdefgh"]
    rows, said = [], {}
    for i in range(1, 121):  # invented messages that share paragraphs
        own = {"thanks", *rng.sample(common, rng.randrange(4))} if i % 3 else {"thanks", f"only{i}"}
        said[i] = own
        rows.append((i, "\n\n".join(sorted(own))))
    want = dict.fromkeys(said)
    for i in range(200, 240):
        quoted = {*rng.sample(common, rng.randrange(1, 4)), *rng.sample(["thanks", f"only{rng.randrange(1, 121)}"], 1), "cut"}
        rows.append((i, "\n".join([*(f"> {p}\n>" for p in sorted(quoted)), f"reply{i}"])))
        said[i] = {f"reply{i}"}
        want[i] = quoted
    asked = set().union(*filter(None, want.values()))
    distinct = {frozenset(said[i] & asked): i for i in sorted(said, reverse=True)}
    want = {i: quoted and plain_parent(quoted, {i: own for own, i in distinct.items()}) for i, quoted in want.items()}
    assert parents(spark, rows) == want


def test_deep_quotes_tell_repeated_exchanges_apart(spark):
    rows = []
    for start, topic in ((10, "Lunch?"), (20, "Dinner?"), (30, "Tea?")):  # invented turns
        turns = [topic, "yes", "thanks", "bye", "see you"]
        rows += [(start + n, "\n".join("> " * (n - i) + turns[i] for i in range(n + 1))) for n in range(5)]
    assert parents(spark, rows) == {i: i - 1 if i % 10 else None for i, _ in rows}


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=30))
def test_plan_places_every_piece(histogram):
    used = dict.fromkeys(histogram, 0)
    for taken, count in packing.plan(histogram, 64):
        assert sum(n * k for n, k in taken.items()) <= 64
        for n, k in taken.items():
            used[n] = used.get(n, 0) + k * count
    assert {n: k for n, k in used.items() if k} == histogram


def test_packed_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's A  test, isn't it? Yes!!", "İΣσ ΣAΣ. ᾳ é", "x<|endoftext|>y", "中文 12.5%\x1c\x85", "word, " * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, texts[2])], "doc_id long, text string")
    got = packing.pack(docs, file).toPandas()
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [1]
        own = got[got["doc_id"] == i]
        want = {(a, len(ids[a:a + 2048]), zlib.crc32(np.array(ids[a:a + 2048], "<u4").tobytes()), len(ids)) for a in range(0, len(ids), 2048)}
        assert set(own[["start", "length", "ids_crc32", "doc_tokens"]].itertuples(index=False, name=None)) == want
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 2048
