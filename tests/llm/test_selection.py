import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from shoplake.llm import filter_audit, importance_sampling, prefix_forest, queries

VECTORS = "vec_id long, embedding array<float>, label string"


def cosine(a, b):
    a, b = np.array(a, dtype=np.float64), np.array(b, dtype=np.float64)
    return a @ b / np.sqrt((a @ a) * (b @ b))


def test_neighbours_match_comparing_all(spark):
    pick = np.random.default_rng(3)
    centre = pick.standard_normal(32)
    rows = [(i, pick.standard_normal(32)) for i in range(1200)]
    rows += [(i, centre + 0.1 * pick.standard_normal(32)) for i in range(1200, 1800)]  # near vectors
    rows += [(i, rows[7][1]) for i in range(1800, 2100)]  # copies
    rows = [(i, np.float32(v).tolist(), "x") for i, v in rows]
    odd = [(2100, None, "x"), (2150, [0.0] * 32, "x"), (2200, [float("nan")] * 32, "x"), (2250, [], None), (None, rows[0][1], "x"), (2300, [1.0, None], "x")]
    table = spark.createDataFrame(rows + odd + rows[:50], VECTORS)
    got = defaultdict(list)
    for r in prefix_forest.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 2100, 50))
    found = 0
    for q, near in got.items():
        exact = sorted((-cosine(rows[q][1], v), i) for i, v, _ in rows if i != q)
        assert [r for r, _, _ in near] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(cosine(rows[q][1], rows[i][1]), abs=1e-12) for _, i, s in near)
        found += sum(s >= -exact[4][0] - 1e-12 for _, _, s in near)
    assert found >= 0.9 * 5 * len(got)
    assert [i for _, i, _ in got[1800]] == [7, 1801, 1802, 1803, 1804]
    few = table.where("vec_id in (0, 1, 2)")
    assert prefix_forest.nearest_neighbours(few, few.where("vec_id = 0")).count() == 2
    assert prefix_forest.nearest_neighbours(table.limit(0), table).count() == 0
    assert prefix_forest.nearest_neighbours(table, table.limit(0)).count() == 0


def test_gram_table_tells_strings_apart():
    grams = [f"w{i % 700}".encode() for i in range(5000)] + [b"", b"\xc3\xa9" * 9]
    table = importance_sampling.GramTable(grams, 97)
    slots = defaultdict(set)
    for gram, slot in zip(grams, table.slot, strict=True):
        slots[slot].add(gram)
    assert len(slots) == 702 and all(len(x) == 1 for x in slots.values())
    count = Counter(grams)
    assert all(table.count[s] == count[g] and table.bucket[s] == crc32(g) % 97 for g, s in zip(grams, table.slot, strict=True))


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_a_plain_computation(spark, docs, no_docs, corpus, longest):
    def grams(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [b" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    target = [corpus[2][1], "A few, plain words!", None, ""]
    s, t = Counter(), Counter()
    for text in (r[1] for r in corpus):
        s.update(crc32(g) % 50 for g in grams(text)[1])
    for text in target:
        t.update(crc32(g) % 50 for g in grams(text)[1])
    gain = [floor(1000 * log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    rows = []
    for doc_id, text, _ in corpus:
        n, found = grams(text)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(g) % 50] for g in found)
        rows.append([n >= 20, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), doc_id, len(found), weight])
    drawn = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2]))[: 40 * sum(r[0] for r in rows) // 100]
    want = Counter((r[2], r[3], r[4], r[1], drawn.index(r) + 1 if r in drawn else None) for r in rows)
    got = importance_sampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=40, longest=longest, buckets=50)
    assert Counter(map(tuple, got.collect())) == want and drawn
    assert importance_sampling.resample(no_docs, docs).count() == 0
    assert importance_sampling.resample(docs, no_docs).count() == len(corpus)


def test_shapley_weights_are_those_of_all_orders():
    for n in (1, 2, 3, 5):
        want = [[0] * 2**n for _ in range(n)]
        for order in permutations(range(n)):
            before = 0
            for i in order:
                want[i][before] -= 1
                before |= 1 << i
                want[i][before] += 1
        got = filter_audit.shapley_weights(n)
        assert [row[1:] for row in got] == [row[1:] for row in want]  # the empty coalition removes nothing


def brute_force_audit(docs, labels):
    """Apply the five filters one after the other in every order; docs are (doc_id, text, source)."""
    good, toxic = {d for d, q, _ in labels if q == 1 and d is not None}, {d for d, _, t in labels if t == 1 and d is not None}
    least = {}
    for d, text, _ in docs:
        if d is not None:
            least[text or ""] = min(d, least.get(text or "", d))
    fails, parts = [], defaultdict(list)
    for d, text, source in docs:
        text = text or ""
        words = text.encode().split()
        mine = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        mine |= {"D": bool(re.search("[#$%&*|]", text)), "E": d is not None and least[text] < d}
        parts[source or ""].append(len(fails))
        fails.append({f for f in mine if mine[f]})
    out = {}
    for part, rows in parts.items():
        share = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = list(rows)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                share[f] += len(gone)
                failing = sum(f in fails[i] for i in rows)
                lost = [sum(docs[i][0] in kind for i in gone) for kind in (good, toxic)]
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(fails[i] == {f} for i in rows), *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit_matches_running_every_order(spark, docs, no_docs, corpus):
    rows = [(d, text, "copy" if d and d % 3 else None) for d, text, _ in corpus]
    rows += [(60, "SHOUTING # text", ""), (61, "again and again " * 40, "copy"), (62, "again and again " * 40, "web"), (63, None, "web"), (59, "again and again " * 40, "web")]
    labels = [(3, 1, 0), (30, 1, 0), (60, 0, 1), (61, None, 1), (62, 1, None), (62, 1, 0), (None, 1, 1), (900, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == brute_force_audit(rows, labels)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(no_docs, labels, "lines").count() == 0


def test_jobs_over_a_data_folder(spark, sf001):
    docs, labels = queries.read_table(spark, sf001, "documents"), queries.read_table(spark, sf001, "labels")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, sf001).collect()}
    assert got == brute_force_audit(docs.select("doc_id", "text", "source").collect(), labels.select("doc_id", "quality", "toxic").collect())
    drawn = queries.benchmark_like_sample(spark, sf001)
    assert drawn.count() == docs.count() and {f.dataType.simpleString() for f in drawn.schema} == {"bigint"}
    near = queries.nearest_vectors(spark, sf001)
    assert near.columns == ["query_id", "rank", "vec_id", "score"] and near.count() == 5 * near.select("query_id").distinct().count()
