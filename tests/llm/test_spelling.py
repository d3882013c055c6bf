"""Spelling variants against comparing all words with each other. All words are made up for the test."""

import random
from collections import Counter

import pytest

from lapsekit.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words", [30_000, 60])
def test_forms_and_roots(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)  # small blocks spread one length over many of them
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcéß", k=rnd.randint(4, 7))) for _ in range(900)]
    words += ["Ünited", "ünited", "日本語日本", "日本語日木", "a" * 300, "a" * 301]
    rows = [x for x in words for _ in range(rnd.choice([2, 3, 3, 7, 20]))] + [None, ""]
    counts = {k: n for k, n in Counter(filter(None, rows)).items() if n >= 3 and len(k) >= 5}
    near = {x: [y for y in counts if _one_edit(x, y)] for x in counts}
    best = {x: min(y, key=lambda k: (-counts[k], k), default=None) for x, y in near.items()}
    form = {x: y if y and counts[y] >= 2 * counts[x] else None for x, y in best.items()}

    def root(x):
        return root(form[x]) if form[x] else x

    expected = {(x, form[x], root(x), n, len(near[x]), counts[form[x]] if form[x] else None) for x, n in counts.items()}
    frame = spark.createDataFrame([(x, 1, "x") for x in rows], "word string, n int, form string")
    assert {tuple(x) for x in spelling.group_spelling_variants(frame).collect()} == expected
    assert spelling.group_spelling_variants(frame.limit(0)).count() == 0


def test_letter_runs_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't PANIC, Élan_x 3d", "y"), (2, None, "y"), (3, "", "y")], "doc_id long, text string, word string")
    assert sorted(x["word"] for x in spelling.letter_runs(docs).collect()) == ["d", "don", "panic", "t", "x", "Élan"]
