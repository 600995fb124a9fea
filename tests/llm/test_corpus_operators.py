"""Operators that compare documents with each other or with corpus-wide estimates."""

import collections
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import components, decontaminate, domain_scores, filters, near_dedup, robust_outliers


def _texts(n, seed, words=60):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5_000)}" for _ in range(words)) for _ in range(n)]


def _components(ids, links):
    to = {i: i for i in ids}
    for a, b in itertools.chain(links, links, links, links):
        low, high = sorted((to[a], to[b]))
        to = {i: low if c == high else c for i, c in to.items()}
    return to


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(7, 7), (None, 3)]
    out = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in out.collect()} == _components([*range(21), *range(100, 110)], links[:-2])


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 300])
def test_near_duplicates_equal_all_pairs(spark, block):
    rng = random.Random(3)
    base, rows = _texts(6, 1), []
    for i in range(90):
        words = base[i % 6].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(60)] = f"new{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " "), (202, "one two"), (203, "One two"), (None, "one two"), (204, "one two three")]

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    out = near_dedup.near_duplicates(docs, width=4, block=block).collect()
    assert {r.doc_id: r.component_id for r in out if r.doc_id is not None} == _components(sets, links)
    assert len(out) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in out if r.doc_id is not None)


def test_links_of_exactly_the_least_similarity_hold_in_large_clusters(spark):
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words[:80], words, words[20:]])], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs, width=1, block=50).collect()} == {0}


def test_one_row_of_each_group_stays(spark):
    text = _texts(2, 9)
    docs = spark.createDataFrame([(1, text[0]), (1, text[0]), (2, text[0] + " end"), (3, text[1]), (3, text[0] + " x")], "doc_id long, text string")
    assert sorted(map(tuple, filters.keep_one_of_each(docs).collect())) == [(1, text[0]), (3, text[1])]
    assert filters.keep_one_of_each(docs.limit(0)).isEmpty()


def test_tiles_find_reordered_items(spark):
    item, other = _texts(2, 4, 40)
    words = item.split()
    rows = [(1, "start " + item.upper() + " end"), (2, " ".join(words[20:] + ["and"] + words[:20])), (3, " ".join(words[:12])),
            (4, None), (5, _texts(1, 8)[0]), (None, item)]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "two words"), (None, item)], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: (r.item_ids, r.coverage) for r in found} == {1: ([7], 1.0), 2: ([7], 1.0)}


def test_tiles_take_the_longest_run_first_and_never_overlap():
    item = np.arange(1, 11, dtype=np.uint64)
    words = np.array([1, 2, 3, 4, 5, 0, 3, 4, 5, 6, 7, 8, 9, 10], np.uint64)
    assert decontaminate.tiled_words(item, words, np.arange(14), 3) == 8
    assert decontaminate.tiled_words(item, words, np.arange(14), 2) == 10


def test_text_counts_and_a_planted_outlier(spark):
    rows = [(i, t, None, "s") for i, t in enumerate(_texts(80, 6))]
    rows += [(100, " ".join(w + "***" for w in rows[0][1].split()), None, "s"), (101, "a b c d e f g h " * 5, "en", "s"),
             (102, None, "en", None), (103, "x\ny\nx\n\nx", "en", "s"), (104, rows[1][1], "xx", "alone")]
    out = {r.doc_id: r for r in robust_outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, r in out.items() if not r.kept] == sorted([100, 101, 102, 103], key=list(out).index)
    assert not out[100].base_failed and out[101].n_repeat_words == 40 and out[103].n_dup_lines == 2 and out[102].n_words == 0


@pytest.mark.parametrize("block", [10, 1 << 20])
def test_scores_equal_counted_models(spark, block):
    rows = [(1, "the cat sat on the mat"), (2, "the dog sat"), (3, "a dog ate the cat"), (4, None), (5, ""), (None, "The cat"), (2, "again the dog")]
    target = {1, 3}
    texts = [(i, (t or "").lower().split()) for i, t in rows]

    def counts(own):
        out = collections.Counter()
        for w in own:
            out.update([*(["<s>"] if w else []), *w, *zip(["<s>", *w], w)])
        return out

    def loss(w, others, a, b):
        c, n = counts(others), sum(map(len, others))
        weight = domain_scores.BIGRAM_WEIGHT if c[a] else 0
        return -math.log(weight * c[a, b] / max(1, c[a]) + (1 - weight) * (c[b] + 1) / (n + size))

    size, want = len({x for _, w in texts for x in w}), []
    for k, (i, w) in enumerate(texts):
        sides = [[v for j, (o, v) in enumerate(texts) if j != k and (o in target) == side] for side in (True, False)]
        want.append((str(i), len(w), sum(loss(w, sides[0], a, b) - loss(w, sides[1], a, b) for a, b in zip(["<s>", *w], w)) / len(w) if w else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = domain_scores.cross_entropy_difference(docs, spark.createDataFrame([(1,), (3,), (3,), (None,)], "doc_id long"), block)
    got = sorted((str(r.doc_id), r.n_words, r.score) for r in out.collect())
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2])


def test_scores_hold_for_counts_beyond_32_bits():
    rows = pa.table({"doc_id": [1], "text": ["cat"]})
    n, many = len(domain_scores._distinct(rows["text"])), 43 * 10 ** 8
    total, target = (domain_scores._pack(np.full(n, c, np.int64)) for c in (2 * many, many))
    answers = pa.table({"doc_id": pa.array([None], pa.int64()), "part": [0], "n": [n], "total": [total], "target": [target]})
    sums = {"vocabulary": 10, "all_words": 5 * many, "target_words": many}
    out = domain_scores._score(sums)(rows, answers).to_pylist()
    # the word always follows the start in both models, so they differ in its share of all words alone
    weight = domain_scores.BIGRAM_WEIGHT
    assert out[0]["score"] == pytest.approx(math.log(weight + (1 - weight) / 4) - math.log(weight + (1 - weight)))
