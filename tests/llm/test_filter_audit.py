"""The filter audit against applying every order of filters in plain Python. All texts are made up for the test."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lapsekit.llm.filter_audit import adjacent_swaps, audit_filters

CONDITIONS = {"S": ("short", lambda x: len(x) < 6), "X": ("has x", lambda x: "x" in x), "U": ("upper", lambda x: x != x.lower())}


@pytest.mark.parametrize("n", range(1, 6))
def test_swaps_pass_through_every_order_once(n):
    order, seen = list(range(n)), {tuple(range(n))}
    for i in adjacent_swaps(n):
        order[i], order[i + 1] = order[i + 1], order[i]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert seen == set(permutations(range(n)))


def test_every_step_of_every_order(spark):
    columns = {"S": F.length("text") < 6, "X": F.contains("text", F.lit("x")), "U": F.col("text") != F.lower("text")}
    texts = ["long enough", "x", "x marks it", "BIG X", "BIG", None, "", "long enough", "long enough", "x marks it", "BIG", "fine text", "long enough"]
    docs = [(i, x, ("en", "de", None)[i % 3], 7) for i, x in enumerate(texts)] + [(None, "long enough", "en", 7), (11, "fine text", "en", 7)]
    labels = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, 12)] + [(None, 1, 1), (0, None, None)]
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", 99), 99 if i is None else i)
    marks = {i: (q == 1, t == 1) for i, q, t in labels[:12]}
    judged = []
    for i, text, part, _ in docs:
        fails = {k for k, (_, test) in CONDITIONS.items() if test(text or "")} | ({"C"} if first[text or ""] != (99 if i is None else i) else set())
        judged.append((part or "", fails, *marks.get(i, (False, False))))
    expected, shapley = {}, Counter()
    for part in {x[0] for x in judged}:
        for order in permutations("SXUC"):
            left = [x for x in judged if x[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                failing = [x for x in judged if x[0] == part and name in x[1]]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(x[1] == {name} for x in failing), sum(x[2] for x in gone), sum(x[3] for x in gone)
                ]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, n int")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(frame, marked, columns, part=F.coalesce("lang", F.lit("")), copies="C").collect()
    assert len(found) == len(expected)
    for x in found:
        counts = [x["kept"], x["removed"], x["redundant"], x["unique_fails"], x["good_lost"], x["toxic_lost"]]
        assert counts == expected[x["part"], x["filter_order"], x["step"]]
        assert x["shapley"] == shapley[x["part"], x["filter_order"][x["step"] - 1]]
    assert audit_filters(frame.limit(0), marked, columns, part=F.col("lang"), copies="C").count() == 0
