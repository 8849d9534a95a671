"""Model outputs meet their stated properties; basket mining equals brute-force counting."""

import itertools

import numpy as np
from shoplake.plans import baskets


def auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = np.array(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_frequent_sets_equal_brute_force(spark):
    # made-up baskets for the test
    rows = [(o, p) for o, ps in enumerate([[1, 2, 3], [1, 2], [2, 3], [1, 2, 3, 4], [4], [1, 2, 2], [3, 1]]) for p in ps]
    rows.append((99, None))
    items = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_product_sets(items, 2).collect()}
    sets = [set(ps) for ps in [[1, 2, 3], [1, 2], [2, 3], [1, 2, 3, 4], [4], [1, 2, 2], [3, 1]]]
    expected = {}
    for size in range(1, 5):
        for combo in itertools.combinations(range(1, 5), size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= 2:
                expected[combo] = n
    assert got == expected
    pairs = {(r["product_a"], r["product_b"]): r for r in baskets.products_bought_together(items, 2).collect()}
    assert set(pairs) == {k for k in expected if len(k) == 2}
    r = pairs[(1, 2)]
    assert r["orders"] == 4 and abs(r["support"] - 4 / 7) < 1e-12 and abs(r["confidence_a_b"] - 4 / 5) < 1e-12
    assert abs(r["lift"] - (4 / 7) / ((5 / 7) * (5 / 7))) < 1e-12
