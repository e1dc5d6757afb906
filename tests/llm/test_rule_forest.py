"""The isolation forest of the quality rules: path lengths and unusual combinations of usual values."""

import random

import numpy as np

from starforge.llm import quality_rules


def test_scores_equal_plain_walks_through_the_trees():
    rng = np.random.default_rng(4)
    rows = np.round(rng.normal(size=(300, 3)), 1)
    forest = quality_rules.IsolationForest.fit(rows, trees=20, tree_rows=64)

    def path(tree, row, node=0):
        below = forest.below[tree, node]
        if below == node:
            return forest.depth[tree, node]
        return path(tree, row, below + int(row[forest.column[tree, node]] > forest.split[tree, node]))

    plain = [2 ** (-np.mean([path(t, row) for t in range(20)]) / forest.usual) for row in rows]
    assert np.allclose(forest.score(rows), plain)
    assert forest.score(np.array([[50.0, 50.0, 50.0]]))[0] > max(plain[:50])


def test_unusual_combinations_of_usual_values_are_found(spark):
    # Texts made up for this test: short words without symbols, long ones with a few, and some short ones with a few.
    rng = random.Random(6)

    def text(length, symbols):
        words = ["".join(rng.choices(letters, k=length)) for letters in ["abcde", "fghij"] * 100]  # no word follows itself
        return " ".join([w[:-1] + "#" if i < symbols else w for i, w in enumerate(words)])

    kinds = [("usual", 4, 0), ("usual", 9, 16)] * 300 + [("odd", 4, 16)] * 12
    rows = [(i, text(length, symbols), int(kind == "usual")) for i, (kind, length, symbols) in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge(table.drop("quality"), table.filter("doc_id % 2 = 0").drop("text")).collect()}
    assert len({r.anomaly for r in judged.values()}) == 1  # nothing lies outside the usual ranges
    assert all(judged[i].kept == bool(usual) for i, _, usual in rows)
