"""Runs, centroid clusters and MinHash groups against brute-force versions, on rows that the tests make up."""

import hashlib
import random

import numpy as np

from starforge.llm import centroid_clusters, minhash, word_runs


def _plain_runs(words, repeats, least):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least, repeats * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_plain_search():
    rng = random.Random(1)
    for _ in range(800):
        size = rng.randint(0, 70)
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(size)]
        if size > 5:
            start, period = rng.randrange(size), rng.randint(1, size // 3 + 1)
            words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
            words[rng.randrange(size)] = 9
        for repeats, least in ((4, 6), (2, 2), (3, 1)):
            whole, parts = word_runs.RunFinder(repeats, least), word_runs.RunFinder(repeats, least)
            whole.extend(words)
            for at in range(0, size, 7):
                parts.extend(words[at:at + 7])
            assert whole.finish() == parts.finish() == _plain_runs(words, repeats, least)


def test_collapsed_texts_and_digests(spark):
    rows = [(1, None), (2, ""), (3, "go on  go on\ngo on go on go on now"), (3, "go on  go on\ngo on go on go on now"),
            (None, "x " * 9), (5, "a b c " * 30_000 + "end"), (6, "x x x x x y y y y y y")]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, runs string, found int")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in word_runs.collapse_runs(docs).collect()]
    assert got == [(1, [], ""), (2, [], ""), (3, [(0, 10, 2)], "go on now"), (3, [(0, 10, 2)], "go on now"),
                   (None, [(0, 9, 1)], "x"), (5, [(0, 90_000, 3)], "a b c end"), (6, [(5, 6, 1)], "x x x x x y")]
    digests = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    sha = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("", "0,10,2\n", "go on now")}
    assert tuple(digests[1]) == (1, 0, None, None, None, None, sha[""], sha[""])
    assert tuple(digests[3]) == (3, 1, 0, 10, 2, 5000, sha["0,10,2\n"], sha["go on now"])
    assert word_runs.run_digests(docs.limit(0)).count() == 0


def _plain_clusters(vectors, count, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:count]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for vector in vectors.values():
            groups.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else c
                     for n, c in enumerate(centroids)]
    return {i: (*nearest(vector)[::-1], centroids[nearest(vector)[1]]) for i, vector in vectors.items()}


def test_clusters_match_plain_search(spark):
    rng = random.Random(3)
    for spread, size in ((2, 300), (40, 200), (0, 30), (9, 3)):  # few places give many ties and equal centroids
        vectors = {i: [rng.randint(-spread, spread) for _ in range(3)] for i in range(size)}
        table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(3)
        got = centroid_clusters.cluster_vectors(table, clusters=8).collect()
        expected = _plain_clusters(vectors, 8, 3)
        assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == expected
        assert {r.inertia for r in got} == {sum(e[1] for e in expected.values())}
        assert all(r.cluster_inertia == sum(e[1] for e in expected.values() if e[0] == r.cluster) for r in got)


def test_vectors_that_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [1.0, nan]), (5, [inf, 1.0]), (6, [1.0]), (7, []), (None, [1.0, 1.0]),
            (1, [0.5, -0.01])]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<float>, cluster string")
    whole = centroid_clusters.whole_vectors(table, width=2)
    assert sorted(map(str, (tuple(r) for r in whole.collect()))) == ["(1, [32, -1])", "(1, [32, -1])", "(None, [64, 64])"]
    assert sorted((r.vec_id or 0, r.cluster) for r in centroid_clusters.cluster_vectors(whole, 1).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroid_clusters.cluster_vectors(whole.limit(0)).count() == 0


def _shingles(text):
    words = (text or "").lower().split()
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}


def test_minhash_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for base in ([rng.choice(vocabulary) for _ in range(size)] for size in (3, 12, 60, 60, 150)):
        for _ in range(60):  # copies from nearly equal to hardly alike, some of them copies of copies
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 6)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
            base = words if rng.random() < 0.1 else base
    texts += [None, "", " \n", "One", "one", texts[7], texts[7].upper()]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, set_id string")
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def test_minhash_on_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "x y z"), (2, "x y z"), (None, "a b c"), (None, "q r s"), (4, "long text " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect() if r.doc_id)
    assert got == [(1, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1), (4, 2, 4)]
    assert {r.component_id for r in minhash.near_duplicates(docs).filter("doc_id is null").collect()} == {1, None}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_fill_every_place_and_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 2, 40, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        other = np.concatenate([one[:size - size // 4], rng.integers(0, 1 << 63, size // 4, np.uint64)])
        a, b = minhash.sketch(one, 2000), minhash.sketch(other, 2000)
        assert a.max() < np.iinfo(np.uint64).max
        alike = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
        assert abs((a == b).mean() - alike) < 0.06


def test_shingle_sets_leave_a_task_a_few_at_a_time():
    import hashlib

    import pandas as pd

    from starforge.llm import minhash
    texts = [f"a b c{i} d" for i in range(1000)]
    ids = [hashlib.md5(minhash.shingle_set(t, 2, minhash._WordHashes()).tobytes()).digest() for t in texts]
    ids[7] = b"another set"
    got = list(minhash._hashed_sets(iter([pd.DataFrame({"set_id": ids, "text": texts})]), 2))
    assert max(map(len, got)) <= 256
    found = pd.concat(got)
    assert list(found["set_id"]) == ids[:7] + ids[8:] and all(len(s) == 3 for s in found["shingles"])


def test_copies_changed_in_different_places_are_hardly_compared(spark, monkeypatch):
    seen, pairs_of = [], minhash._rest_pairs

    def counted(*args):
        pairs = pairs_of(*args)
        seen.append(pairs.count())
        return pairs

    monkeypatch.setattr(minhash, "_rest_pairs", counted)
    plain = [f"w{i}" for i in range(100)]
    copies = [plain]
    for i in range(80):  # each has a passage of its own that shares a phrase with the next copy's and one with the last copy's
        at = 1 + 37 * i % 88
        own = [f"a{i}", f"b{i}", *[f"own{i}-{n}" for n in range(7)], f"a{i + 1}", f"b{i + 1}"]
        copies.append(plain[:at] + own + plain[at + 11:])
    copies.append(["one", "more", *copies[-1]])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(copies)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: min(i, 80) for i in range(len(copies))}
    assert seen[0] < 5 * len(copies)
