"""Score documents with a sparse ensemble of rules.

Shallow boosted and bagged trees on text measures supply candidate rules: every path from a root
to a node is a conjunction of thresholds. A logistic regression with an L1 penalty gives most rules
the weight zero. The rest become one column expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 12
DEPTH = 3
PENALTY = 0.0003
#: Labelled rows that are learned from, about; more add cost but hardly change so few thresholds.
SAMPLE_ROWS = 200_000
#: The sample is this small, so few partitions hold it and each pass over it is short.
SAMPLE_PARTITIONS = 6

#: measure, whether above, threshold
Path = frozenset[tuple[str, bool, float]]


def tree_paths(description: str, measures: Sequence[str]) -> set[Path]:
    """All paths from a root to a node, from the printed form of a tree ensemble."""
    paths: set[Path] = set()
    above: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            above = [x for x in above if x[0] < depth] + [(depth, (measures[int(found[2])], found[3] == ">", float(found[4])))]
            paths.add(frozenset(x for _, x in above))
        elif "Tree" in line:
            above = []
    return paths


def _holds(path: Path) -> Column:
    tests = (F.col(x) > t if above else F.col(x) <= t for x, above, t in sorted(path))
    return reduce(lambda a, b: a & b, tests).cast("double")


def learn_score(labelled: DataFrame, measures: Sequence[str], sample_rows: int = SAMPLE_ROWS) -> Column:
    """An expression over the measures: the probability that `quality` is 1.

    `labelled` has doc_id, the measures and `quality`; other rows than 0 and 1 teach nothing. Of more
    than `sample_rows` rows a part is taken by a hash of doc_id. With one kind of label only, the
    score is that label; without any it is a half.
    """
    known = labelled.where(F.col("quality").isin(0, 1)).select("doc_id", *measures, F.col("quality").cast("double").alias("label"))
    n, good = known.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return F.lit(good / n if n else 0.5)
    share = int(min(1.0, sample_rows / n) * 1_000_000)
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).dropna().coalesce(SAMPLE_PARTITIONS)
    rows = VectorAssembler(inputCols=list(measures), outputCol="features").transform(rows).checkpoint()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, featureSubsetStrategy="onethird", seed=1).fit(rows)
    paths = sorted(tree_paths(forest.toDebugString, measures), key=sorted)
    if not paths:
        return F.lit(good / n)
    # Many rows obey the same rules; each such group is one weighted row.
    ruled = rows.groupBy("label", F.array(*map(_holds, paths)).alias("obeyed")).count().coalesce(1)
    ruled = ruled.select("label", F.col("count").cast("double").alias("weight"), array_to_vector("obeyed").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50, weightCol="weight")
    model = lasso.fit(ruled)
    weighted = (_holds(path) * float(w) for path, w in zip(paths, model.coefficients) if w)
    return 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
