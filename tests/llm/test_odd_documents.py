"""Documents that once stopped a job, damaged others or were judged by another row's verdict."""

import os
import random
import zlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, filters, section_tokens, text, token_shards


def _prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "house", "stone", "walks", "under", "light", "quiet", "garden", "story", "window"]) + rng.choice(["s", "", "ed", "ing"])
                    + (f" of{rng.randrange(400)}" if rng.random() < 0.3 else "") for _ in range(n))


def test_nul_characters_tell_words_apart():
    words = ["a", "b\0", "$\0", "'", "a\0\0", "\0", "\0\0", "a" * 8, "a" * 8 + "\0", "", "c"]
    h = text.split_words(next(text.column_slices(pa.array([" ".join(words)])))[2]).hashes()
    assert len(np.unique(h)) == len(words) - 1


def test_token_ids_stay_right_after_a_text_with_nul(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["cost $\0 b\0 x", "it's ' a ' b $", "\0", "b\0b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = str(tmp_path)
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_shards.shard_digests(token_shards.write_shards(docs, folder, path, 2, 1), folder).collect()}
    plain = tokenizers.Tokenizer.from_file(path)
    ids = [np.array(plain.encode(t, add_special_tokens=False).ids + [2], "<u4") for t in texts]
    assert found == {i: (len(own), zlib.crc32(own.tobytes())) for i, own in enumerate(ids)}


def test_white_space_of_any_length_is_encoded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding, _ = section_tokens._encoding(file.read())
    for n in (64, 65, 127, 128, 129, 1000, 4097):
        for space in " \n\t":
            given = f"a{space * n}b  c"
            assert section_tokens.encode_whole(encoding, given, longest=64) == encoding.encode_ordinary(given)
    assert encoding.decode(section_tokens.encode_whole(encoding, "x" + " " * 1_200_000 + "y")) == "x" + " " * 1_200_000 + "y"


def test_items_in_scripts_without_spaces_are_found(spark):
    item = "春天来了花园里的花都开了"
    docs = spark.createDataFrame([(1, "他说" + item + "。"), (2, "冬天的河流很安静没有人在那里")], "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_ids, r.coverage) for r in found] == [(1, [9], 1.0)]


def test_rows_are_judged_by_their_own_text(spark):
    item, clean, poor = _prose(1), _prose(2), "spam " * 60
    rows = [(1, clean, 0), (1, item, 0), (None, item, 0), (None, clean + " end", 0), (1, poor, 0), (None, poor, 0), (2, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int").selectExpr("*", "'en' lang", "'a' source")
    kept = filters.keep_untested(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and kept.count() == 5 and kept.where(F.col("text") == item).isEmpty()
    regular = [(r.doc_id, r.text) for r in filters.keep_regular(docs).collect()]
    assert (1, clean) in regular and (None, clean + " end") in regular and not any(t == poor or t is None for _, t in regular)


@pytest.mark.parametrize("rows", [0, 300])
def test_the_whole_pipeline_runs_on_odd_tables(spark, tmp_path, rows):
    texts = [(None if i % 50 == 7 else i % 280, _prose(i), "en", f"s{i % 3}", None, 1) for i in range(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_key int"
    spark.createDataFrame(texts, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 > 0), int(i % 11 == 0)) for i in range(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _prose(3))] if rows else [], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() <= rows
