"""License scan by diagonal voting, in DataFrame functions only.

Every pair of close words of a text that also stands in a license template votes
for a diagonal: text position minus template position. An exact quotation puts
all its votes on one diagonal; inserted or missing words spread them over
neighbouring ones, which are merged. Pairs may skip a word, so that a changed or
missing word costs a notice that word alone and not its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose every exact occurrence counts as a place, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Notices that are recognized with small changes, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the apache license 2 0": "apache-2.0",
    "licensed under the apache license v2 0": "apache-2.0",
    "licensed under the apache 2 0 license": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}
#: Words that tell one license from another; a notice that has them is not recognized without them.
NAMES = ("apache", "2", "v2", "mit", "mozilla", "cc", "by", "nc", "sa")
#: Share of a notice's words that a text must have; all notices may miss one.
SHARE = 0.8
#: Diagonals this far apart belong to one passage, as in "under the (terms and conditions of the) ...".
DRIFT = 5
#: Words of a pair are at most this far apart.
REACH = 2

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _template_rows() -> list[tuple]:
    """Pairs of close words of each template, and the empty pair that every document meets."""
    rows = [(-1, None, False, 0, [], [0, 0], "")]
    for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words, phrase = text.split(), text in PHRASES
        names = [] if phrase else [k for k, w in enumerate(words) if w in NAMES]
        rows += [(i, label, phrase, len(words), names, [a, b], f"{words[a]} {words[b]}")
                 for a in range(len(words)) for b in range(a + 1, min(a + (1 if phrase else REACH) + 1, len(words)))]
    return rows


def _hits(pairs: list[str]) -> Column:
    """Places of the given word pairs in the array column ``words``, and the empty pair."""
    first = sorted({p.split()[0] for p in pairs if p})

    def at(gap: int) -> Column:
        def pair(word: Column, i: Column) -> Column:
            both = F.when(word.isin(first), F.concat(word, F.lit(" "), F.get("words", i + gap)))
            return F.struct(i.alias("place"), F.lit(gap).alias("gap"), both.alias("pair"))
        return F.filter(F.transform("words", pair), lambda hit: hit["pair"].isin(pairs))

    mark = F.array(F.struct(F.lit(0).alias("place"), F.lit(1).alias("gap"), F.lit("").alias("pair")))
    return F.concat(*map(at, range(1, REACH + 1)), mark)


def _labels(which: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find license phrases and notices in ``documents(doc_id, text, ...)``.

    Words are runs of letters, digits and characters beyond ASCII, lower-cased.
    Returns one row per input row: ``doc_id, n_words, n_base`` (exact places of
    ``PHRASES``), ``first_word`` and ``last_word`` (least and greatest start of a
    place, words from 0, or null), ``base_labels``, ``labels`` (those and the
    recognized ``NOTICES``; both distinct, sorted, comma-joined) and ``score``,
    the greatest share of a template that was found. Null texts count as empty.
    Rows that repeat a ``doc_id`` stay apart; other columns are ignored.
    """
    spark = documents.sparkSession
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _NO_WORD), "")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    rows = _template_rows()
    # the templates are the constants above, a few kilobytes
    templates = F.broadcast(spark.createDataFrame(
        rows, "template int, label string, phrase boolean, size int, names array<int>, at array<int>, pair string"))
    hits = texts.select("doc_id", "row", F.size("words").alias("n_words"), F.inline(_hits(sorted({r[-1] for r in rows}))))
    votes = hits.join(templates, "pair").where("gap = 1 or not phrase")
    one = ["doc_id", "row", "n_words", "template", "label", "phrase", "size", "names"]
    diagonals = votes.groupBy(*one, (F.col("place") - F.col("at")[0]).alias("diagonal")).agg(F.collect_set("at").alias("found"))
    along = Window.partitionBy("row", "doc_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1).over(along) > DRIFT)
    runs = diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(along))
    passages = runs.groupBy(*one, "run").agg(
        F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.flatten(F.collect_list("found")))).alias("found"))
    passages = passages.withColumn("share", F.size("found") / F.greatest("size", F.lit(1)))
    exact = F.col("phrase") & (F.col("share") == 1)
    named = F.size(F.array_except("names", "found")) == 0
    close = ~F.col("phrase") & (F.col("size") > 0) & (F.col("share") >= SHARE) & named
    return passages.groupBy("doc_id", "row", "n_words").agg(
        F.count(F.when(exact, 1)).alias("n_base"), F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"), _labels(exact).alias("base_labels"),
        _labels(exact | close).alias("labels"), F.max(F.when(exact | close, F.col("share")).otherwise(0.0)).alias("score"),
    ).select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """License phrases and notices in every row of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{table_dir}/documents.parquet"))
