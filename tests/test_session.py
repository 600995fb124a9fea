"""Published tables are keyed by a fingerprint of their inputs."""

from __future__ import annotations

import os
import tempfile

from tidemark import session as S


def test_source_tag_is_stable_and_follows_a_changed_delivery(spark):
    folder = tempfile.mkdtemp(prefix="tag-")
    table = os.path.join(folder, "t.parquet")
    spark.range(10).write.parquet(table)
    first = S.source_tag(table)
    assert S.source_tag(table) == first
    spark.range(5).write.mode("append").parquet(table)
    assert S.source_tag(table) != first
    # a missing input has a tag of its own and does not fail
    assert S.source_tag(os.path.join(folder, "missing")) != S.source_tag(table)


def test_publish_once_reuses_a_complete_table(spark):
    tag = S.source_tag(tempfile.mkdtemp(prefix="pub-src-"))
    first = S.publish_once(spark, spark.range(3), "publish_check", tag)
    again = S.publish_once(spark, spark.range(99), "publish_check", tag)
    assert first == again
    assert spark.read.parquet(again).count() == 3
