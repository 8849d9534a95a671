"""The bounded-memory exact percentile equals numpy's linear percentile, hot groups included."""

import numpy as np

from shoplake.functions.stats import exact_percentiles


def test_matches_numpy_with_a_hot_group_and_null_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.exponential(5.0, 20_000)]
    rows += [("small", float(v)) for v in [3.0, 1.0, 2.0, 2.0]]
    rows += [("one", 7.5), (None, 1.0), (None, 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: (r["p50"], r["p90"], r["p99"]) for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        expected = [float(np.percentile(vals, q)) for q in (50, 90, 99)]
        assert np.allclose(got[g], expected, rtol=1e-12, atol=1e-12), g
