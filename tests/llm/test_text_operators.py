"""Operators that judge or encode one text at a time, against plain rewrites of what they promise."""

import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import license_scan, main_text, nbest_pieces, ordinal_quality, perfect_index, section_tokens, text, token_shards
from tidemark.llm.html_blocks import block_vectors, page_blocks
from tests.llm.ordinary_pages import PAGES

# made-up texts with odd spacing, scripts and symbols
ODD = ["", " ", "a", " a  b ", "tab\tx\r\n\n", "é É ß", "word" * 300, "the cat the cat", "don't 12.5x ''s", "▁x▁ y", "🎉 ok\n", "x<|endoftext|>y"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [*((i, t, "kept") for i, t in enumerate(ODD)), (1, None, None), (None, "a b", None), (1, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("limit", [1, 50, 1 << 20])
def test_words_equal_a_regular_expression(limit):
    seen = {}
    for a, b, part in text.column_slices(pa.array([*ODD, None]), limit):
        words = text.split_words(part)
        found = [bytes(words.data[x:y]).decode() for x, y in zip(words.start, words.end)]
        want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in [*ODD, None][a:b]]
        assert found == list(itertools.chain(*want)) and words.counts.tolist() == list(map(len, want))
        for word, h in zip(found, words.hashes().tolist()):
            assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def test_n_best_equals_all_segmentations_of_a_text():
    model = nbest_pieces.PieceModel.load(_file("piece_bpe_32k.model"))
    scores = {model.spelled[i].decode(): (s, i) for i, s in zip(model.ids.tolist(), model.scores.tolist())}

    def every(rest):
        if not rest:
            yield 0.0, ()
        for k in range(1, len(rest) + 1):
            if rest[:k] in scores:
                score, piece = scores[rest[:k]]
                yield from ((score + s, (piece, *p)) for s, p in every(rest[k:]))

    for sample in ("the cat", "a b c"):
        ids, others = next(nbest_pieces.encode_texts(model, pa.array([sample], pa.large_string()), 5))
        got = [ids.tolist()]
        for other in others:
            cut = ids.tolist()
            for edit in reversed(other["edits"]):
                cut[edit["first"]:edit["first"] + edit["length"]] = edit["ids"]
            got.append(cut)
        best = sorted(every(" " + sample), reverse=True)[:5]
        by_pieces = {p: s for s, p in every(" " + sample)}
        assert np.allclose([by_pieces[tuple(g)] for g in got], [s for s, _ in best]) and len(set(map(tuple, got))) == 5


def test_pieces_give_every_text_back(spark, odd_rows):
    out = nbest_pieces.encode_pieces(odd_rows, _file("piece_bpe_32k.model"))
    assert out.count() == odd_rows.count() and out.where("not restored").isEmpty()
    assert out.limit(0).union(nbest_pieces.encode_pieces(odd_rows.limit(0), _file("piece_bpe_32k.model"))).isEmpty()


def test_shards_hold_the_tokenizers_ids(spark, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    shards = token_shards.write_shards(odd_rows, str(tmp_path / "ids"), _file("word_bpe_49k.json"), end_id=2, n_shards=3)
    got = [tuple(r) for r in token_shards.shard_digests(shards, str(tmp_path / "ids")).orderBy("start").collect()]
    want, start = [], 0
    for r in sorted(odd_rows.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode())):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    store = token_shards.TokenStore(str(tmp_path / "ids"))
    for key in {r.doc_id for r in odd_rows.collect()} - {None}:
        assert [zlib.crc32(ids.astype("<u4").tobytes()) for ids in store.ids(key)] == [crc for i, _, _, crc in want if i == key]
    assert store.ids(987_654_321) == store.ids(-5) == store.ids(token_shards.NO_KEY) == []


def test_perfect_index_is_minimal_and_knows_its_keys():
    keys = text.mix(np.arange(5_000, dtype=np.uint64))
    index = perfect_index.PerfectIndex.build(keys[:4_000])
    assert sorted(index.slots(keys[:4_000])) == list(range(4_000))
    prints = np.zeros(4_000, np.uint32)
    prints[index.slots(keys[:4_000])] = perfect_index.fingerprints(keys[:4_000])
    slots = index.slots(keys[4_000:])
    assert not ((slots >= 0) & (prints[slots] == perfect_index.fingerprints(keys[4_000:]))).any()


def test_section_tokens_add_up_and_crossing_tokens_go_to_the_larger_part(spark, odd_rows):
    out = section_tokens.section_token_counts(odd_rows, _file("byte_bpe_50k.tiktoken")).collect()
    assert all(r.n_tokens == sum(s.n_tokens for s in r.sections) and r.n_outside == 0 for r in out)
    first, last = np.array([0, 3, 8, 10]), np.array([3, 8, 10, 11])
    assert section_tokens.allot(first, last, np.array([0, 5]), np.array([5, 10])).tolist() == [0, 1, 1, -1]
    assert section_tokens.allot(np.array([4]), np.array([6]), np.array([0, 5]), np.array([5, 9])).tolist() == [0]


def test_license_places_and_changed_notices(spark):
    rows = [(1, "CC-BY, all rights reserved"), (1, None), (2, "the general public license. CC by cc by"),
            (3, "Licensed under the new Apache License, Version 2.0"), (None, "cc"), (4, "")]
    out = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as n_words"))
    got = sorted((r.doc_id or 0, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in out.collect() if r.n_words)
    assert got == [(0, 1, 0, None, None, "", ""), (1, 5, 2, 0, 2, "cc-by,reserved", "cc-by,reserved"),
                   (2, 8, 3, 1, 6, "cc-by,gpl", "cc-by,gpl"), (3, 9, 0, None, None, "", "apache-2.0")]
    assert out.count() == len(rows)


def test_notices_may_miss_a_word_but_not_the_name(spark):
    cases = [
        ("This code is licensed under the MIT license.", "mit"),
        ("Distributed under the terms of the MIT License", "mit"),
        ("released under an MIT license", "mit"),
        ("Licensed under the Apache License 2.0", "apache-2.0"),
        ("released under the Apache 2.0 license", "apache-2.0"),
        ("licensed under the terms of the Apache License, Version 2.0", "apache-2.0"),
        ("subject to the conditions of the Mozilla Public License", "mpl"),
        ("Licensed under the Apache License, Version 1.0", ""),
        ("released under the Zlib license", ""),
        ("She studied under the MIT professor of law", ""),
        ("licensed under CC BY 4.0", "cc-by"),
    ]
    out = license_scan.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string"))
    assert [(cases[r.doc_id][0], r.labels) for r in out.orderBy("doc_id").collect()] == cases


def test_main_text_of_a_page_without_article(spark):
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><div class=menu><ul><li><a href=/>Home</a></li></ul></div>
        <div class=content><h1>A &amp; B</h1><p>First   line<br>goes on for some more words here.<p>Second &eacute; part of the story.</div>
        <div id=comments><p>Great post, thanks</p></div><footer>&copy; 2020 all rights reserved</footer>"""
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (None, "u", "<p")]
    out = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[1].text == "A & B\n\nFirst line goes on for some more words here.\n\nSecond é part of the story."
    assert out[1].n_chars == len(out[1].text) and out[2].text == out[3].text == "" and len(out) == 4
    assert [b.text for b in page_blocks("x<!-- <p>no --><b>y</b><div>z")] == ["xy", "z"]


def test_labeller_is_right_on_layouts_it_never_saw():
    weights = main_text.train()
    pages = [main_text.labelled_vectors(seed) for seed in range(500_000, 500_200)]
    pages = [p for p in pages if len(p[0])]
    found = main_text.label_pages([x for x, _ in pages], weights)
    assert np.mean(np.concatenate([f == y for f, (_, y) in zip(found, pages)])) > 0.98


def test_labeller_on_ordinary_pages():
    """Most blocks of hand-written pages of many kinds are judged rightly; none of these pages is trained on."""
    found = []
    for page in PAGES.values():
        blocks = page_blocks(page)
        main = [b.text.startswith("@@") for b in blocks]
        for b in blocks:
            b.text = b.text.replace("@@", "")
        found += list(main_text.label_pages([block_vectors(blocks)], main_text.train())[0] == main)
    assert np.mean(found) >= 0.9


def test_pages_with_thousands_of_unclosed_elements():
    assert len(page_blocks("<div>a</x> " * 40_000)) == 40_000


def test_grades_hold_on_unseen_ratings():
    rng = np.random.default_rng(5)

    def sample(n):
        grades = rng.integers(0, 3, n)
        return [np.unique(np.append(rng.integers(100, 300, 10), [g, g + 10])).astype(np.int32) for g in grades], grades

    model = ordinal_quality.fit_arrays(*sample(3_000), 3)
    assert model.thresholds[0] < model.thresholds[1]
    features, grades = sample(200)
    tails = model.tails(np.array([model.weights[f].sum() for f in features]))
    assert np.mean((tails > 0.5).sum(1) == grades) > 0.95


def test_grading_without_ratings_keeps_all(spark, odd_rows):
    ratings = spark.createDataFrame([(1, None), (99, 2)], "doc_id long, grade int")
    model = ordinal_quality.fit(odd_rows, ratings, 3)
    assert ordinal_quality.grade(odd_rows, model).where("kept").count() == odd_rows.count()
    assert ordinal_quality.keep_graded(odd_rows, model).columns == odd_rows.columns
