"""Source mixing, centroid clusters and source divergence against plain versions of the same task."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm import centroid_clusters, source_divergence, source_mix

# ---------------------------------------------------------------- centroid clusters


def _plain_clusters(vectors, k, rounds, seed):
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centers = [list(v[1]) for v in order[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x: min(range(len(centers)), key=lambda j: (gap(x, centers[j]), j))
    for _ in range(rounds):
        held = collections.defaultdict(list)
        for _, x in vectors:
            held[nearest(x)].append(x)
        for j, xs in held.items():
            centers[j] = [sum(c) // len(xs) for c in zip(*xs)]
    rows = [(i, nearest(x), gap(x, centers[nearest(x)])) for i, x in vectors]
    inertia = collections.Counter()
    for _, j, d in rows:
        inertia[j] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return [(i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, j, d in rows]


@pytest.mark.parametrize("width, run, size", [(32, 4096, 100), (3, 7, 100), (3, 7, 1 << 26)])
def test_clusters_equal_a_plain_search(spark, monkeypatch, width, run, size):
    monkeypatch.setattr(centroid_clusters, "RUN_VECTORS", run)
    rng = random.Random(size)
    vectors = [(i, [rng.randrange(-size, size) for _ in range(7)]) for i in range(150)]
    vectors += [(i + 1000, vectors[i][1]) for i in range(20)] + [vectors[3]] * 3
    out = centroid_clusters.cluster(spark.createDataFrame(vectors, "vec_id long, cells array<int>").repartition(3), k=5, rounds=4, width=width)
    assert sorted(map(tuple, out.collect())) == sorted(_plain_clusters(vectors, 5, 4, 3))


def test_fewer_vectors_than_centroids_and_none(spark):
    two = spark.createDataFrame([(1, [0, 0]), (2, [5, 5])], "vec_id long, cells array<int>")
    assert sorted((r.distance, r.inertia) for r in centroid_clusters.cluster(two).collect()) == [(0, 0), (0, 0)]
    assert centroid_clusters.cluster(two.limit(0)).isEmpty()


def test_unsound_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.0001], 1), (2, [0.5], 1), (3, None, 1), (4, [float("nan"), 0.0], 1), (5, [None, 0.0], 1), (6, [float("inf"), 0.0], 1), (7, [1e300, 0.0], 1)]
    out = centroid_clusters.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cells int"), dimensions=2)
    assert list(map(tuple, out.collect())) == [(1, [512, -1])]

# ---------------------------------------------------------------- source mix


def _plain_targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows, sources = [], ["web", "é", "b", None, "books", "tiny", "z"]
    for i in range(1500):
        source = "web" if i % 3 == 0 else rng.choice(sources[:5])
        rows.append((i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 20, 40, 400]))), source, 7))
    rows += [(5000, "one two", "tiny", 7), (5001, None, "z", 7), (5002, " ", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    out = source_mix.mix(source_mix.weighted_documents(docs)).collect()
    sizes = collections.Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets = _plain_targets(sizes)
    assert len(out) == len(rows)
    taken = collections.Counter()
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[r.source] += r.taken
    assert {s: (taken[s], targets[s]) for s in sizes if abs(taken[s] - targets[s]) > 10} == {}    # half of the second shortest document
    again = source_mix.mix(source_mix.weighted_documents(docs.repartition(5))).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_better_documents_are_drawn_more_often(spark):
    good = [(i, " ".join(f"word{chr(97 + j)}{chr(97 + i % 26)}" for j in range(20)), "a") for i in range(400)]
    poor = [(i, "12 34 56 78 90 " * 4, "a") for i in range(400, 800)]
    other = [(i, "some more words " * 7, "b") for i in range(800, 1000)]
    out = source_mix.mix(source_mix.weighted_documents(spark.createDataFrame(good + poor + other, "doc_id long, text string, source string")), weights=(1, 2))
    taken = {r.doc_id: r.taken for r in out.collect()}
    assert sum(taken[i] > 0 for i in range(400)) > 5 * sum(taken[i] > 0 for i in range(400, 800))


def test_mix_of_nothing_and_of_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.size, r.target, r.taken) for r in source_mix.mix(source_mix.weighted_documents(docs)).collect()) == [(1, 0, 0, 0), (2, 0, 0, 0)]
    assert source_mix.mix(source_mix.weighted_documents(docs.limit(0))).isEmpty()

# ---------------------------------------------------------------- source divergence


def _plain_divergence(rows, least=3, top=200):
    rows = [tuple(v or "" for v in r) for r in rows]
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = []
    gap = lambda p, q: (p - q) * (p - q) // q
    for lang in {r[0] for r in rows}:
        docs, counts = collections.Counter(), {r[1]: collections.Counter() for r in rows if r[0] == lang}
        for _, source, text in (r for r in rows if r[0] == lang):
            docs.update(set(words(text)))
            counts[source].update(words(text))
        kept = [t for t in docs if docs[t] >= least]

        def p(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        of = {s: p(c) for s, c in counts.items()}
        q = p(sum(counts.values(), collections.Counter()))
        for s in counts:
            pairs = [(-sum(gap(of[s][t], of[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            terms = [(-gap(of[s][t], q[t]), t.encode()) for t in kept if counts[s][t] and of[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(found))]
    return sorted(out)


@pytest.mark.parametrize("held, words", [(1 << 20, 60), (10, 12), (1 << 20, 1)])
def test_divergence_equals_a_plain_count(spark, monkeypatch, held, words):
    monkeypatch.setattr(source_divergence, "_HELD", held)
    rng = random.Random(words)
    vocabulary = [f"{a}é{b}" if words > 1 else "only" for a, b in itertools.product("abcdefghij", repeat=2)][:words]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(vocabulary[:1 + rng.randrange(words)]).upper() + rng.choice(["", "-", "\x00", "9"]) for _ in range(rng.randrange(30)))
        rows.append((rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "c", "d", None]), text))
    rows += [("xx", "a", "rare words"), ("xx", "b", None), ("en", "silent", ""), ("fr", None, None)] + [("it", "a", "uno due")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(3)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == _plain_divergence(rows)
    assert source_divergence.source_divergence(docs.limit(0)).isEmpty()


def test_only_the_first_terms_are_listed(spark):
    rows = [("en", s, " ".join(f"{s}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(50))) for s in "abab" * 3]
    out = source_divergence.source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), top=9).collect()
    assert sorted(map(tuple, out)) == _plain_divergence(rows, top=9)
