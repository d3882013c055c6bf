"""What each of several filters removes, in every order that they could be applied in.

Documents are counted by part and by *failure mask*, the set of filters that they fail. The counts
of a part become a decision diagram: level i asks whether filter i is failed, equal nodes are
shared, and every node knows how many documents lie below it. The path on which nothing fails then
tells what each filter removes after those before it. All orders are reached by swapping two
neighbouring levels at a time, which rewrites those two levels only.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("n", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)  # the counts of one filter in one order
_LAST = (1 << 63) - 1


def adjacent_swaps(n: int) -> list[int]:
    """Places to swap with their right neighbour, one after another, to pass through every order of `n` things once."""
    if n < 2:
        return []
    swaps, inner, leftwards = [], adjacent_swaps(n - 1), True
    for i in range(len(inner) + 1):
        swaps += range(n - 2, -1, -1) if leftwards else range(n - 1)
        if i < len(inner):
            swaps.append(inner[i] + leftwards)  # the last thing now stands first and shifts the others
        leftwards = not leftwards
    return swaps


class Diagram:
    """A decision diagram over the failure masks of `filters`, weighted with document counts.

    `levels[i]` has a node (if passed, if failed) for each way that filter i and later ones can still
    decide; its entries number the nodes of the next level, and those of the last level the rows of
    `leaves`. `below[i][k]` sums the counts under node k.
    """

    def __init__(self, filters: str, counts: Mapping[int, np.ndarray]):
        self.order = list(filters)
        nothing = np.zeros(len(COUNTS), np.int64)
        # Bit i of a mask belongs to filter i, so the table halves by its lowest bit first.
        table = [counts.get(mask, nothing) for mask in range(1 << len(filters))]
        by_path = [table[int(f"{i:0{len(filters)}b}"[::-1], 2)] for i in range(len(table))]
        known: dict = {}
        below = [known.setdefault(tuple(x.tolist()), len(known)) for x in by_path]
        self.leaves = np.array(list(known), np.int64)
        self.levels: list[list[tuple[int, int]]] = []
        for _ in filters:
            known = {}
            below = [known.setdefault(x, len(known)) for x in zip(below[::2], below[1::2])]
            self.levels.insert(0, list(known))
        self.below = [self.leaves] * (len(filters) + 1)
        for i in reversed(range(len(filters))):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.below[i] = np.array([self.below[i + 1][a] + self.below[i + 1][b] for a, b in self.levels[i]])

    def swap(self, i: int) -> None:
        """Exchange levels i and i + 1."""
        known: dict = {}
        lower = self.levels[i + 1]
        self.levels[i] = [
            tuple(known.setdefault((lower[a][k], lower[b][k]), len(known)) for k in (0, 1)) for a, b in self.levels[i]
        ]
        self.levels[i + 1] = list(known)
        self._add_up(i + 1)
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Along the path on which nothing fails: what each filter removes, and what is left after it."""
        node, found = 0, []
        for level, below in zip(self.levels, self.below[1:]):
            passed, failed = level[node]
            found.append((below[failed], below[passed]))
            node = passed
        return found


def audit_part(part: str, filters: str, counts: Mapping[int, np.ndarray]) -> pd.DataFrame:
    """Every step of every order of the filters for the documents of one part (columns: `STEPS`)."""
    diagram, rows = Diagram(filters, counts), []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        rows += [(part, order, i + 1, left[0], *lost) for i, (lost, left) in enumerate(diagram.steps())]
    steps = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "good_lost", "toxic_lost"])
    of = [order[step - 1] for order, step in zip(steps["filter_order"], steps["step"])]
    removed = steps["removed"].groupby(of)
    alone = steps["removed"].where(steps["step"] == len(filters)).groupby(of).first()
    return steps.assign(
        redundant=removed.transform("max") - steps["removed"],  # the first filter removes all that fail it
        unique_fails=[int(alone[x]) for x in of],
        shapley=removed.transform("sum"),
    )


def failure_counts(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column], part: Column, copies: str) -> DataFrame:
    """Documents by part and failure mask: part, mask, n, good, toxic.

    `conditions` tell from `text` alone whether a text fails a filter; filter number i is bit i of the
    mask. The filter named `copies`, the last bit, fails for a text that a smaller doc_id has too.
    """
    mask = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(conditions.values()))
    text = F.coalesce("text", F.lit("")).alias("text")
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), text).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), F.coalesce(mask, F.lit(0)).alias("mask")
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    def total(name: str) -> Column:
        return F.sum(F.coalesce(name, F.lit(0))).alias(name)

    rows = judged.join(marks, "doc_id", "left").groupBy("doc_id", "part", "digest", "mask").agg(
        F.count("*").alias("n"), total("good"), total("toxic")
    )
    # A text's copies shrink to one row per part, which remembers the smallest doc_id and its own counts.
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), *COUNTS)).alias("first")
    texts = rows.groupBy("digest", "part", "mask").agg(first, *map(total, COUNTS))
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    passed = {x: F.when(is_first, F.col(f"first.{x}")).otherwise(0) for x in COUNTS}
    split = texts.select("part", "mask", *COUNTS, *(passed[x].alias(f"first_{x}") for x in COUNTS))
    later = F.struct((F.col("mask") + (1 << len(conditions))).alias("mask"), *((F.col(x) - F.col(f"first_{x}")).alias(x) for x in COUNTS))
    both = F.array(F.struct("mask", *(F.col(f"first_{x}").alias(x) for x in COUNTS)), later)
    return split.select("part", F.inline(both)).where("n > 0").groupBy("part", "mask").agg(*map(total, COUNTS))


def audit_filters(
    docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column], part: Column, copies: str = "E"
) -> DataFrame:
    """What each filter removes from each part of the documents, for every order of the filters.

    `conditions` map one-letter names to conditions on `text` that are true for texts to remove; one
    more filter, named `copies`, removes texts that a smaller doc_id has too. `part` is a string column
    of `docs`. `labels` tell by doc_id which documents are good (`quality` = 1) or toxic (`toxic` = 1).
    The number of orders grows fast: 5 filters have 120, 7 have 5040.

    Returns a row per part, order and step with document counts: kept after the step, removed by it,
    redundant (fail its filter but were removed before), unique_fails (fail no other filter), good_lost
    and toxic_lost among the removed, and shapley, the filter's removed summed over all orders.

    A null text is empty; a condition that is null counts as passed. Rows that repeat a doc_id are
    documents of their own, none a copy of the other. A row without doc_id comes after all others and
    has no labels. Repeated labels count if any of them is 1. Without documents there are no rows.
    """
    names = "".join([*conditions, copies])

    def audit(key: tuple, masks: pd.DataFrame) -> pd.DataFrame:
        return audit_part(key[0], names, dict(zip(masks["mask"], masks[list(COUNTS)].to_numpy(np.int64))))

    return failure_counts(docs, labels, conditions, part, copies).groupBy("part").applyInPandas(audit, STEPS)
