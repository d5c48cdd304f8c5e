"""Word pieces, languages, quality rules and licences on small texts made up for the tests."""

import itertools
import os
import random
import re
import textwrap
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wildedge.llm import language, licence_texts, licences, quality, wordpiece


def greedy_pieces(word, known):
    """Longest match first, piece by piece; bytes where no piece matches."""
    word, count, at, spelt = "▁" + word, 0, 0, False
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        count += 1 if end else len(word[at].encode())
        spelt |= end is None
        at = end or at + 1
    return count, spelt


@settings(max_examples=600, deadline=None)
@given(st.sets(st.from_regex("▁?[abñ]{0,5}", fullmatch=True), max_size=24), st.text("abñd☃", min_size=1, max_size=14))
def test_piece_counts_equal_longest_match(pieces, word):
    assert wordpiece.PieceCounter(pieces)[word] == greedy_pieces(word, pieces - {""})


def test_token_counts_of_odd_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " the  the\n"), (4, "the ☃"), (4, "the"), (5, "2024"), (6, "ñción"), (7, "\U0001f9ff")],
                                 "doc_id long, text string")
    got = sorted(tuple(r) for r in wordpiece.count_tokens(docs, file).collect())
    assert got[:3] == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 2, 2, 0)]
    assert [r[1:] for r in got[3:]] == [(1, 1, 0), (2, 3, 0), (1, 5, 0), (1, 3, 0), (1, 5, 1)]


WORDS = {"xa": "lora mipa tola rima pola", "xb": "grunz krutz strand wurz", "xc": "oueaux eauxie quelou"}


def invented(lang, i):
    words = WORDS[lang].split()
    return " ".join(words[(i * k) % len(words)] for k in range(1, 9))


def test_languages_of_held_out_documents(spark):
    rows = [(i, invented(lang, i), lang) for i in range(240) for lang in [sorted(WORDS)[i % 3]]]
    rows += [(900, None, "xa"), (901, "12 + 3!", "xb"), (902, invented("xc", 3), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify(docs).collect()}
    held = [i for i in range(240) if got[i]["held_out"]]
    assert 30 < len(held) < 90
    assert all(got[i]["lang_pred"] == sorted(WORDS)[i % 3] for i in held)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "xc"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    kept = {r["doc_id"] for r in language.in_known_language(docs).collect()}
    assert kept == set(got) - {900, 901}


def repeated_words(words, window=8):
    seen = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    inside = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
    return len(inside)


@settings(max_examples=200, deadline=None)
@given(st.text("ab \n\t é#|", max_size=60), st.integers(1, 4))
def test_quality_counts_equal_plain_ones(text, times):
    text = text * times
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().strip()]
    got = quality.measure(text.encode())
    assert got[:5] == (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
                       len(lines) - len(set(lines)), repeated_words(words))


def test_rules_reject_junk_and_keep_prose(spark):
    prose = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(40)) + "." for i in range(60)]
    junk = [" | ".join(f"cell{(i + k * k) % 89}" for k in range(40)) for i in range(8)]  # invented table debris
    rows = list(enumerate(prose + junk)) + [(100, None), (101, ""), (102, "too short")]
    got = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["kept"] for i in range(60))
    assert not any(got[i]["kept"] for i in range(60, 68))
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (100, 101, 102))


def test_licences_by_dice_coefficient(spark):
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT licence!\nMore text."), (2, "One. All rights reserved. Two."),
        (3, "Licensed under the Apache License, Version 2.0.\nAll rights reserved."), (4, "No rights at all."), (5, None), (6, ""),
        (7, "This work is licensed under the GNU General Public License version 3 only.")], "doc_id long, text string")
    got = {(r["doc_id"], r["licence"]): r["dice"] for r in licences.find_licences(docs).collect()}
    assert got == {(1, "MIT"): 1.0, (2, "all-rights-reserved"): 1.0, (3, "Apache-2.0"): 1.0, (3, "all-rights-reserved"): 1.0,
                   (7, "GPL-3.0"): pytest.approx(22 / 23)}
    assert licences.find_licences(docs, templates=[]).count() == 0


def test_licences_over_several_lines(spark):
    whole = {name: text for name, text in licence_texts.TEXTS if name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")}
    names = sorted(whole)
    rows = [(i, "Some title\n\n" + textwrap.fill(whole[name], 60) + "\n\nThe end of it.") for i, name in enumerate(names)]
    rows += [(10, "Read this.\nThis work is licensed under the GNU\nGeneral Public License, version 3.\nThank you."),
             (None, "Released under\nthe MIT License."), (11, "\n".join(f"line {i} of the text" for i in range(300)))]
    got = {(r["doc_id"], r["licence"]): r["dice"] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{(i, name): 1.0 for i, name in enumerate(names)}, (10, "GPL-3.0"): 1.0, (None, "MIT"): 1.0}


def plain_licences(text, templates, least=0.8):
    """Compares every run of lines with every template; the best that do not overlap, by licence."""
    def pairs(passage):
        words = re.findall(r"[^\W_]+", passage.lower())
        return set(itertools.pairwise(words))

    lines = [line for line in text.split("\n") if re.search(r"[^\W_]", line)]
    found = []
    for i in range(len(lines)):
        for j in range(i, len(lines)):
            own = pairs(" ".join(lines[i:j + 1]))
            dice, order = max((2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), -k) for k, (_, t) in enumerate(templates))
            if dice >= least:
                found.append((-dice, i, j, templates[-order][0]))
    kept = []
    for match in sorted(found):
        if all(match[1] > k[2] or match[2] < k[1] for k in kept):
            kept.append(match)
    return {name: max(-m[0] for m in kept if m[3] == name) for name in {m[3] for m in kept}}


def test_licences_equal_a_comparison_of_all_runs(spark):
    rng = random.Random(12)
    words = "use copy sell the work free of charge and keep this notice".split()
    templates = [(f"T{k}", " ".join(rng.choice(words) for _ in range(n))) for k, n in enumerate((3, 5, 9, 30, 45))]  # invented licences
    rows = []
    for i in range(120):
        text = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(templates)[1].split()
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = rng.choice([*words, "other", "any"])
            text += rng.choice([["Title"], ["the"], []]) + [" ".join(part)]
        rows.append((i, "".join(rng.choice([" ", " ", "\n"]) if c == " " else c for c in "\n".join(text))))
    got = {}
    for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), templates=templates).collect():
        got.setdefault(r["doc_id"], {})[r["licence"]] = r["dice"]
    want = {i: found for i, text in rows if (found := plain_licences(text, templates))}
    assert len(want) > 60
    assert got == {i: pytest.approx(found) for i, found in want.items()}
