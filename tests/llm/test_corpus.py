import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import capacity_packing, context_tree, curve_packing, decontamination, sharding, toxicity
from shoplake.llm.tokens import default_tokenizer


def test_benchmark_windows_mark_exactly_their_words(spark, docs, no_docs, corpus):
    words = corpus[4][1].split()
    items = spark.createDataFrame([(1, " ".join(words[20:35])), (2, "Short, indeed!"), (3, None), (4, "SHORT"), (None, "at all")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, items).collect()}
    assert got[4].n_hit == 15 and got[4]["items"] == ["1"] and got[4].n_words == len(words)
    assert got[43].n_hit == 1 and got[43]["items"] == ["4"]
    assert got[41].n_words == 0 and not any(got[i].n_hit for i in (0, 1, 2, 3, 41, 50))
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and not {4, 43} & {r.doc_id for r in kept.collect()}
    assert decontamination.benchmark_hits(no_docs, items).count() == 0
    assert decontamination.benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0


def reference_ids(text):
    return [*Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids, 1]


def test_curve_sequences_hold_every_id_once(docs, no_docs, corpus):
    pieces, fill = defaultdict(list), Counter()
    for r in curve_packing.pack_along_curve(docs, length=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        fill[r.sequence_id] += len(r.ids) // 4
    assert max(fill.values()) <= 256 and sum(v < 256 for v in fill.values()) <= 8
    for doc_id, text, _ in corpus:
        if doc_id != 43:  # which is there twice
            assert [x for _, part in sorted(pieces[doc_id]) for x in part] == reference_ids(text)
    assert curve_packing.pack_along_curve(no_docs).count() == 0


def test_hilbert_neighbours_touch():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(cube, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_like_documents_lie_side_by_side(spark):
    pick = np.random.default_rng(2)
    words = [[f"topic{k}word{i}" for i in range(80)] for k in range(12)]
    rows = [(i, " ".join(pick.choice(words[i % 12], 60))) for i in range(1200)]  # invented texts on twelve topics
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = curve_packing.fit_projection(docs).curve_keys([t for _, t in rows])
    topics = np.argsort(keys) % 12
    assert np.mean(topics[1:] == topics[:-1]) > 0.8


def test_tight_sequences_give_every_document_back(docs, no_docs, corpus):
    pieces = defaultdict(list)
    for r in capacity_packing.pack_by_capacity(docs, length=256).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u2")
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            pieces[doc_id].append((start, ids[a:b].tolist()))
            assert (positions[a:b] == np.arange(b - a)).all()
    for doc_id, text, _ in corpus:
        if doc_id != 43:
            assert [x for _, part in sorted(pieces[doc_id]) for x in part] == reference_ids(text)
    assert capacity_packing.pack_by_capacity(no_docs).count() == 0


def test_best_fit_takes_the_least_room():
    sizes = np.array([7, 5, 5, 3, 3, 2])
    place, n = capacity_packing.best_fit_decreasing(sizes, 10)
    assert n == 3 and all(sizes[place == i].sum() <= 10 for i in range(n)) and place[0] == place[3]


def test_shards_share_bytes_and_number_their_rows(spark):
    rows = [(i, 5 if i % 3 == 0 else i * 7919 % 1000, i, 20 + i % 50) for i in range(4000)]  # a third has one key
    table = spark.createDataFrame(rows, "id long, key long, tie long, size long")
    got = sharding.assign_shards(table, 8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    mean = sum(size.values()) / 8
    assert len(size) == 8 and all(abs(v - mean) < 0.1 * mean for v in size.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values()) and len(got) == 4000
    assert sharding.assign_shards(table.limit(0), 8).count() == 0


def test_small_groups_of_equal_keys_stay_in_one_shard(spark):
    # few rows of uneven size, so that a single one fills many ranges
    rows = [(i, i // 2 * 7919 % 1000, i * 31 % 400, 250 if i % 20 < 2 else 100 + i % 7) for i in range(400)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "id long, key long, tie long, size long"), 40).collect()
    shards, size = defaultdict(set), Counter()
    for r in got:
        shards[r.key].add(r.shard)
        size[r.shard] += r["size"]
    assert len(got) == 400 and all(len(s) == 1 for s in shards.values())
    assert max(size.values()) - min(size.values()) < 1000  # of about 1,200 each


def test_toxicity_orders_grades_of_unseen_texts(spark, no_docs):
    pick = np.random.default_rng(5)
    words = [f"plain{i}" for i in range(60)]
    # invented marks of three grades: rude ones from grade 1, vile ones in grade 2
    def text(grade):
        return " ".join([*pick.choice(words, 30), *(["rudeness"] if grade else []), *(["vilest"] if grade > 1 else [])])

    rows = [(i, text(i % 3), i % 3) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_on_labels(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "grade"))
    got = toxicity.toxicity_scores(table.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.severity) == r.grade for r in got]) > 0.95
    kept = toxicity.drop_toxic(table, table.select("doc_id", "grade")).collect()
    assert {r.grade for r in kept} == {0} and len(kept) == 300
    odd = table.select("doc_id", "text", F.lit(1).alias("n chars"), F.lit("x").alias("severity"))
    assert toxicity.drop_toxic(odd, table.select("doc_id", "grade")).where("`n chars` = 1 AND severity = 'x'").count() == 300
    assert toxicity.drop_toxic(no_docs, table.select("doc_id", "grade")).count() == 0
    assert toxicity.drop_toxic(table, table.select("doc_id", "grade").limit(0)).count() == 900


def test_language_model_scores(docs, no_docs, corpus):
    held = F.col("doc_id") % 5 == 2
    got = sorted(context_tree.score_texts(docs, held).collect(), key=lambda r: (str(r.doc_id), r.score))
    count = Counter()
    for doc_id, text, _ in corpus:
        if doc_id is None or doc_id % 5 != 2:
            count.update([*(text or "").lower().split(), None])
    total = sum(count.values())
    for (doc_id, text, _), r in zip(sorted(corpus, key=lambda x: str(x[0])), got, strict=True):
        words = [*(text or "").lower().split(), None]
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (doc_id, len(words), sum(w in count for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    assert context_tree.score_texts(no_docs, held).count() == 0


def plain_context_tree(train, texts, depth):
    """log10 probabilities by context-tree weighting, one dictionary entry for each context and decided bits."""
    def steps(text):
        data = bytes(depth) + b" ".join((text or "").encode().lower().split()) + b"\n"
        for i in range(depth, len(data)):
            for bit in range(8):
                prefix = (data[i] + 256) >> (8 - bit)
                yield [(data[i - d : i], prefix) for d in range(depth + 1)], data[i] >> (7 - bit) & 1

    seen = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for text in train:
        for path, bit in steps(text):
            for node in path:
                seen[node][bit] += 1
            for short, long in zip(path, path[1:], strict=False):
                longer[short].add(long)
    own = {k: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for k, (a, b) in seen.items()}
    weighted = {}
    for node in sorted(seen, key=lambda k: -len(k[0])):
        rest = sum(weighted[c] for c in longer[node])
        weighted[node] = own[node] if len(node[0]) == depth else np.logaddexp(own[node], rest) - math.log(2)
    for text in texts:
        total = 0
        for path, bit in steps(text):
            mixed, left, one = 0, 1, 0.5
            for node in path:
                if node not in seen:
                    break
                one = (seen[node][1] + 0.5) / (sum(seen[node]) + 1)
                stop = 1 if len(node[0]) == depth else math.exp(own[node] - math.log(2) - weighted[node])
                mixed, left = mixed + left * stop * one, left * (1 - stop)
            one = mixed + left * one
            total += math.log10(one if bit else 1 - one)
        yield total


@pytest.mark.parametrize("table", [1_000_000, 500])
def test_scores_are_those_of_the_whole_context_tree(spark, corpus, monkeypatch, table):
    monkeypatch.setattr(context_tree, "MOST_COMMON_GRAMS", table)
    monkeypatch.setattr(context_tree, "GATHERED", 3000)
    rows = [r for r in corpus if r[0] is not None and r[0] not in (43, 50)]
    got = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lines string"), F.col("doc_id") % 5 == 2).collect()}
    want = plain_context_tree([t for i, t, _ in rows if i % 5 != 2], [t for _, t, _ in rows], context_tree.DEPTH)
    for (doc_id, _, _), score in zip(rows, want, strict=True):
        assert got[doc_id].score == pytest.approx(score, rel=1e-6), doc_id
        assert got[doc_id].bits_per_byte == pytest.approx(-score * math.log2(10) / got[doc_id].n_bytes, rel=1e-6)
