"""Learn an ordered list of rules that reject junk documents, by sequential covering.

A rule is a conjunction of thresholds on text measures. It is grown condition by condition on two
thirds of the labelled rows, each time taking the condition with the largest gain in information
about rejects, then pruned back on the other third to the conditions that hold up there. Rows that
a rule covers are set aside and the next rule is learned from the rest.

Every step is one aggregation that returns a count for each measure, bin and label, so its size
does not depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Thresholds tried for each measure: quantiles of the labelled rows.
THRESHOLDS = 24
#: A rule has this many conditions at most, and must be right about this share of what it rejects.
MAX_CONDITIONS = 4
MIN_PRECISION = 0.8
#: Rules must reject this many labelled rows at least when grown, so that none rests on a few odd ones.
MIN_COVERED = 5


@dataclass(frozen=True)
class Condition:
    """`measure` above or at most `threshold`."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    return reduce(lambda a, b: a & b, (x.column() for x in rule))


def verdict(rules: Sequence[Rule]) -> Column:
    """The rules as one conditional expression: false from the first rule that holds, else true."""
    return reduce(lambda sofar, rule: F.when(holds(rule), False).otherwise(sofar), reversed(rules), F.lit(True))


def _thresholds(rows: DataFrame, measures: Sequence[str]) -> dict[str, list[float]]:
    shares = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    found = rows.agg(*(F.percentile_approx(x, shares, 10_000).alias(x) for x in measures)).first()
    return {x: sorted(set(found[x] or [])) for x in measures}


def _gains(counts: dict[tuple[str, int, bool], int], cuts: dict[str, list[float]]) -> Iterator[tuple[float, int, Condition]]:
    """For each possible condition: information gained about rejects, and rejects covered."""
    one = next(iter(cuts))
    total = {bad: sum(n for (x, _, b), n in counts.items() if x == one and b == bad) for bad in (True, False)}
    if not total[True]:
        return
    prior = log2(total[True] / (total[True] + total[False]))
    for measure, thresholds in cuts.items():
        below = {True: 0, False: 0}
        for i, threshold in enumerate(thresholds):
            for bad in below:
                below[bad] += counts.get((measure, i, bad), 0)
            for above in (False, True):
                bad, good = ((total[x] - below[x]) if above else below[x] for x in (True, False))
                if bad:
                    yield bad * (log2(bad / (bad + good)) - prior), bad, Condition(measure, above, threshold)


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """The best conjunction on the growing rows (columns: measures, bins, bad)."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        covered = rows.where(holds(rule)) if rule else rows
        cells = covered.select("bad", F.explode("bins").alias("cell")).groupBy("cell.measure", "cell.bin", "bad").count().collect()
        counts = {(x["measure"], x["bin"], x["bad"]): x["count"] for x in cells}
        gain, bad, condition = max(_gains(counts, cuts), key=lambda x: x[:2], default=(0.0, 0, None))
        if condition is None or gain <= 1e-9 or bad < MIN_COVERED:
            break
        rule += (condition,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The first conditions of the rule that tell rejects best on the pruning rows; none if they do not."""
    heads = [rule[: i + 1] for i in range(len(rule))]
    seen = rows.agg(*(F.count_if(holds(x) & (F.col("bad") == bad)).alias(f"{i}_{bad}") for i, x in enumerate(heads) for bad in (True, False))).first()
    scored = [(seen[f"{i}_True"] / (seen[f"{i}_True"] + seen[f"{i}_False"] + 1), -i) for i in range(len(heads))]
    _, best = max(scored)
    bad, good = seen[f"{-best}_True"], seen[f"{-best}_False"]
    return heads[-best] if bad and bad >= MIN_PRECISION * (bad + good) else ()


def learn_decision_list(labelled: DataFrame, measures: Sequence[str]) -> list[Rule]:
    """Rules for rejecting documents, in order, from rows with the measures, `doc_id` and `quality` (1 or 0).

    Rows without a label or measure teach nothing. Without rows of both kinds there are no rules.
    Copies of a row count each time. Equal gains go to the measure that is named first.
    """
    rows = labelled.where(F.col("quality").isNotNull()).select(
        *measures, (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0).alias("grows")
    ).dropna()
    cuts = _thresholds(rows, measures)
    if not any(cuts.values()):
        return []
    bins = F.array(*(
        F.struct(F.lit(x).alias("measure"), sum((F.col(x) > t).cast("int") for t in cuts[x]).alias("bin")) for x in measures if cuts[x]
    ))
    rest = rows.withColumn("bins", bins).checkpoint()
    rules: list[Rule] = []
    while True:
        rule = _grow(rest.where("grows"), {x: t for x, t in cuts.items() if t})
        rule = rule and _prune(rest.where("not grows"), rule)
        if not rule:
            return rules
        rules.append(rule)
        rest = rest.where(~holds(rule))


def judge_documents(stats: DataFrame, labels: DataFrame, measures: Sequence[str]) -> DataFrame:
    """`stats` with `passes`: false where a rule learned from `labels` (doc_id, quality) rejects the document."""
    labelled = stats.join(labels.select("doc_id", "quality"), "doc_id")
    return stats.withColumn("passes", verdict(learn_decision_list(labelled, measures)))
