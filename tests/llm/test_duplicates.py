import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplake.llm import line_dedup, pivot_index, simhash, suffix_dedup
from shoplake.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chain_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs, corpus):
    named = [(i, slow_fingerprint(t)) for i, t, _ in corpus]
    ids = [i for i, _ in named if i is not None]
    root = smallest_reachable(ids, [(a, b) for a, x in named for b, y in named if a is not None and b is not None and (x ^ y).bit_count() <= 2])
    got = simhash.simhash_groups(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64) for r in got if r.doc_id is not None) == sorted(x for x in named if x[0] is not None)
    assert all(r.component_id == root[r.doc_id] for r in got if r.doc_id is not None)


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = [r.doc_id for r in simhash.keep_one_per_group(docs).collect()]
    assert len(kept) == len(set(kept)) and None in kept
    assert {3, 43} <= set(kept) and not {30, 31, 41, 42} & set(kept)
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_fingerprints_meet_across_tiles_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 5)
    pick = np.random.default_rng(1)
    base = pick.integers(0, 2**63, 30)
    prints = np.unique(np.concatenate([base, *[base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in pick.integers(0, 62, (12, 2))]]))
    rows = [(int(p), i) for i, p in enumerate(prints)]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long, first_id long"), 2)
    got = {r.node: r.component for r in connected_components(links).collect()}
    root = smallest_reachable(range(len(rows)), [(i, j) for p, i in rows for q, j in rows if (p ^ q).bit_count() <= 2])
    assert {i: got.get(i, i) for i in root} == root


def test_repeated_lines_go_and_the_rest_keeps_its_bytes(spark, docs, no_docs, corpus):
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "lines", "removed_lines"]
    rows = {r.doc_id: r for r in got.collect()}
    text = {i: t for i, t, _ in corpus}
    assert rows[30].text == "" and rows[3].text == text[3] and rows[20].text == text[20] and rows[41].text is None
    assert 0 < len(rows[21].text) < len(text[21]) and rows[21].text.split("\n")[-1] == text[21].split("\n")[-1]
    assert all(r.text == text[i] for i, r in rows.items() if not r.removed_lines)
    assert got.count() == len(corpus) and line_dedup.remove_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("chunk", [8, 2])
def test_short_repeated_blocks_go_whatever_surrounds_them(spark, monkeypatch, chunk):
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", chunk)
    pick = np.random.default_rng(5)
    texts = []
    for i in range(60):  # invented lines; later texts hold blocks of earlier ones, some with blank lines
        lines = [f"line {i} {k}" if pick.random() < 0.9 else " " * int(pick.integers(0, 2)) for k in range(12)]
        for _ in range(3 if i else 0):
            source = texts[pick.integers(0, i)]
            start, size, at = int(pick.integers(0, len(source) - 4)), int(pick.integers(1, 5)), int(pick.integers(0, len(lines)))
            lines[at:at] = source[start : start + size]
        texts.append(lines)
    texts += [["a", "", "", "", "", "b"], ["x", "a", "", "", "", "", "b", "y"], ["", "", "", "c", "", "", ""], ["", "", "", "c", "", "", ""], ["d"] * 5, ["", "", ""], ["", "", ""]]
    seen, expected = {}, []
    for i, lines in enumerate(texts):
        cut = set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + 7, len(lines))):
                block = tuple(lines[start : end + 1])
                doc, until = seen.setdefault(block, (i, end))
                if "".join(block).strip() and (doc != i or start > until):
                    cut |= set(range(start, end + 1))
        expected.append([x for k, x in enumerate(lines) if k not in cut and x.strip()])
    got = line_dedup.remove_repeated_lines(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in got}
    assert [[x for x in text[i].split("\n") if x.strip()] for i in range(len(texts))] == expected
    assert [text[i] for i in range(61, 67)] == ["x\ny", "\n\n\nc\n\n\n", "", "d\nd", "\n\n", "\n\n"]


def test_shared_passages_are_found_whole(docs, no_docs, corpus):
    found = suffix_dedup.shared_passages(docs).collect()
    words = {i: (t or "").lower().split() for i, t, _ in corpus if i is not None}
    assert found and all(r.n_words >= 50 and words[r.doc_id][r.start : r.start + r.n_words] == words[r.other_id][r.other_start : r.other_start + r.n_words] for r in found)
    assert {(r.doc_id, r.start, r.n_words) for r in found if r.doc_id in (20, 21)} == {(20, 40, 80), (21, 0, 80)}
    assert {3, 30, 31, 5, 32} <= {r.doc_id for r in found} and not {1, 2, 4, 40, 41, 43, 50} & {r.doc_id for r in found}
    assert suffix_dedup.shared_passages(no_docs).count() == 0


def test_every_passage_is_found_at_full_length(spark):
    pick = np.random.default_rng(8)

    def fresh(n):
        return [f"w{x}" for x in pick.integers(0, 10**9, n)]

    common, texts = fresh(45), []
    for i in range(60):  # invented texts; each two share a passage, in most of which all but a few words are everywhere
        left = int(pick.integers(0, 8))
        passage = [*fresh(left), *common, *fresh(7 - left)] if i % 4 else fresh(400)
        texts += [[*fresh(30), *passage, *fresh(int(pick.integers(0, 40)))] for _ in range(2)]
    texts += [[*fresh(20), *texts[0][50:120], *texts[8][60:130]], fresh(49), texts[5][:49]]
    holders = {}
    for i, words in enumerate(texts):
        for k in range(len(words) - 49):
            holders.setdefault(tuple(words[k : k + 50]), set()).add(i)
    want = set()
    for i, words in enumerate(texts):
        start = None
        for k in range(len(words) - 48):
            shared = k + 50 <= len(words) and len(holders[tuple(words[k : k + 50])]) > 1
            if shared and start is None:
                start = k
            elif not shared and start is not None:
                want.add((i, start, k - 1 + 50 - start))
                start = None
    found = suffix_dedup.shared_passages(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.n_words) for r in found} == want and len(found) == len(want) > 120
    assert all(texts[r.doc_id][r.start : r.start + 50] == texts[r.other_id][r.other_start : r.other_start + 50] and r.doc_id != r.other_id for r in found)


def test_vectors_link_like_brute_force(spark):
    pick = np.random.default_rng(3)
    base = pick.standard_normal((60, 16))
    near = base[:20] + 0.04 * pick.standard_normal((20, 16))
    rows = [(i, [float(x) for x in v], i % 60 % 3) for i, v in enumerate(np.concatenate([base, near, base[:5] * 2, base[:3]]))]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None, 1.0], 1), (205, [1.0, 2.0], 1)]
    got = pivot_index.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    sound = [(i, np.array(v, np.float32).astype(float), k) for i, v, k in rows if i < 200]
    links = [(i, j) for i, v, k in sound for j, w, m in sound if i != j and k == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
    root = smallest_reachable([r[0] for r in rows], links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (sum(a == i for a, _ in links), root[i]) for i, _, _ in rows}
    assert pivot_index.linked_vectors(got.select("vec_id", F.array(F.lit(0.0)).alias("embedding"), F.lit(1).alias("label")).limit(0)).count() == 0


def test_links_are_found_in_a_group_with_a_third_of_the_vectors(spark):
    pick = np.random.default_rng(4)
    vectors = pick.standard_normal((9000, 64))
    vectors[:3000] = vectors[0] + 0.1 * pick.standard_normal((3000, 64))
    vectors = vectors.astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = sum(int((unit[i : i + 1000] @ unit.T >= 0.98).sum()) for i in range(0, 9000, 1000)) - 9000
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = pivot_index.linked_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert links > 8_000_000 and 0.99 * links < found <= links
