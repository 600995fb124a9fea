"""Detection matching and AP against a direct per-image implementation."""

import datetime as dt
import os

import pandas as pd
import pytest

from tidemark.operators import vision as V
from tidemark.sources.tables import SCHEMAS, read_table


def _iou(a, b):
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    iw = max(0.0, min(ax2, bx2) - max(ax1, bx1))
    ih = max(0.0, min(ay2, by2) - max(ay1, by1))
    inter = iw * ih
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - inter
    return inter / union if union > 0 else 0.0


def _corners(x, y, w, h):
    return (x - w / 2, y - h / 2, x + w / 2, y + h / 2)


def brute_force(dets: pd.DataFrame, boxes: pd.DataFrame, conf_cut: float, thresholds):
    """Per run: per (class, t) list of (confidence, det_id, hit) and truth counts."""
    dets = dets.drop_duplicates(["run_id", "det_id"])
    out = {}
    for run, d in dets.groupby("run_id"):
        d = d[d.confidence >= conf_cut]
        scored = dets[dets.run_id == run].image_path.unique()
        n_truth, ranked = {}, {}
        for img in scored:
            ds, sp, fname = img.split("/")[0], img.split("/")[1], img.split("/")[-1]
            stem = fname.rsplit(".", 1)[0] if "." in fname else fname
            tr = boxes[(boxes.dataset == ds) & (boxes.split == sp) & (boxes.stem == stem)]
            for c, n in tr.groupby("class_id").size().items():
                n_truth[c] = n_truth.get(c, 0) + n
            pi = d[d.image_path == img]
            for c in set(pi.class_id):
                tc = tr[tr.class_id == c].sort_values("line_no")
                pc = pi[pi.class_id == c].sort_values(["confidence", "det_id"], ascending=[False, True])
                for t in thresholds:
                    claimed = set()
                    for _, p in pc.iterrows():
                        pb = _corners(p.x_center, p.y_center, p.box_w, p.box_h)
                        best, best_line = 0.0, None
                        for _, g in tc.iterrows():
                            v = _iou(pb, _corners(g.x_center, g.y_center, g.box_w, g.box_h))
                            if v > best:
                                best, best_line = v, g.line_no
                        hit = best >= t and best_line is not None and best_line not in claimed
                        if hit:
                            claimed.add(best_line)
                        ranked.setdefault((c, t), []).append((p.confidence, p.det_id, int(hit)))
        out[run] = (n_truth, ranked)
    return out


def ap_of(entries, n):
    entries = sorted(entries, key=lambda e: (-e[0], e[1]))
    tp, prec, hits = 0, [], []
    for k, (_, _, h) in enumerate(entries, 1):
        tp += h
        prec.append(tp / k)
        hits.append(h)
    env = prec[:]
    for i in range(len(env) - 2, -1, -1):
        env[i] = max(env[i], env[i + 1])
    return sum(e for e, h in zip(env, hits) if h) / n


@pytest.fixture(scope="module")
def delivery(spark, sf001):
    dets = read_table(spark, sf001, "detections")
    boxes = V.parsed_boxes(read_table(spark, sf001, "label_files"))
    return dets, boxes, dets.toPandas(), boxes.toPandas()


def test_precision_recall_matches_direct_matching(delivery):
    dets, boxes, dets_pd, boxes_pd = delivery
    got = {r.run_id: r for r in V.precision_recall(dets, boxes, conf=0.25).collect()}
    ref = brute_force(dets_pd, boxes_pd, 0.25, [0.5])
    for run, (n_truth, ranked) in ref.items():
        precs, recs = [], []
        for c, n in n_truth.items():
            e = ranked.get((c, 0.5), [])
            h = sum(x[2] for x in e)
            precs.append(h / len(e) if e else 0.0)
            recs.append(h / n)
        assert got[run].precision == pytest.approx(sum(precs) / len(precs))
        assert got[run].recall == pytest.approx(sum(recs) / len(recs))
        assert got[run].truths == sum(n_truth.values())


def test_map_matches_direct_computation(delivery):
    dets, boxes, dets_pd, boxes_pd = delivery
    got = {r.run_id: r for r in V.mean_average_precision(dets, boxes).collect()}
    ref = brute_force(dets_pd, boxes_pd, float("-inf"), V.IOU_STEPS)
    for run, (n_truth, ranked) in ref.items():
        per_t = []
        for t in V.IOU_STEPS:
            per_t.append(sum(ap_of(ranked.get((c, t), []), n) for c, n in n_truth.items()) / len(n_truth))
        assert got[run].map50 == pytest.approx(per_t[0])
        assert got[run].map50_95 == pytest.approx(sum(per_t) / len(per_t))


def test_hand_worked_average_precision(spark):
    # made-up boxes: two truths, three predictions that hit, miss, hit by falling confidence
    labels = spark.createDataFrame(
        [("d/train/labels/a.txt", "0 0.2 0.2 0.1 0.1\n0 0.7 0.7 0.1 0.1\n", dt.datetime(2024, 1, 1))],
        SCHEMAS["label_files"])
    dets = spark.createDataFrame([
        (1, "r", "d/train/images/a.png", 0, 0.2, 0.2, 0.1, 0.1, 0.9),
        (2, "r", "d/train/images/a.png", 0, 0.45, 0.45, 0.1, 0.1, 0.8),
        (3, "r", "d/train/images/a.png", 0, 0.7, 0.7, 0.1, 0.1, 0.7),
    ], SCHEMAS["detections"])
    row = V.mean_average_precision(dets, V.parsed_boxes(labels)).first()
    assert row.map50 == pytest.approx(5 / 6)


def test_boxes_parsed_from_texts_are_not_broadcast(spark):
    """A small label file can hold many boxes, so its size must not choose a broadcast."""
    labels = spark.createDataFrame([("d/val/labels/a.txt", "0 0.5 0.5 0.2 0.2\n", None)], SCHEMAS["label_files"])
    dets = spark.createDataFrame([(1, "r", "d/val/images/a.png", 0, 0.5, 0.5, 0.2, 0.2, 0.9)], SCHEMAS["detections"])
    truth = V.truths(dets, V.parsed_boxes(labels))
    assert truth.count() == 1
    assert "SortMergeJoin" in truth._jdf.queryExecution().executedPlan().toString()


def test_scores_share_one_matching_and_broadcast_no_predictions(spark):
    """Made-up boxes; a prediction without confidence must not take a truth from the sure ones."""
    labels = spark.createDataFrame([("d/val/labels/a.txt", "0 0.5 0.5 0.2 0.2\n0 0.2 0.2 0.1 0.1\n", None)], SCHEMAS["label_files"])
    dets = spark.createDataFrame([(i, "r", "d/val/images/a.png", 0, x, x, 0.2, 0.2, c) for i, (x, c) in enumerate(
        [(0.5, None), (0.5, 0.1), (0.5, 0.9), (0.5, 0.3), (0.8, float("nan"))])], SCHEMAS["detections"])
    boxes = V.parsed_boxes(labels)
    matches = V.written_matches(dets, boxes)
    assert V.precision_recall(dets, boxes, matches=matches).collect() == V.precision_recall(dets, boxes).collect()
    assert V.precision_recall(dets, boxes, matches=matches).first().recall == 0.5
    hits = V.greedy_hits(matches[0], V.IOU_STEPS)
    for scored in (V.best_truths(V.predictions(dets), matches[1]), V.average_precision(hits, V.truth_counts(matches[1])).select("ap")):
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert "det_id" in plan and plan.count("SortMergeJoin") >= 2


def test_all_thresholds_are_scored_in_one_row_a_prediction(spark):
    """Made-up boxes with rivals for one truth, equal, NaN and null confidences, and rows that come twice."""
    labels = spark.createDataFrame([("d/val/labels/a.txt", "0 0.5 0.5 0.2 0.2\n0 0.2 0.2 0.1 0.1\n1 0.8 0.8 0.1 0.1\n", None)], SCHEMAS["label_files"])
    rows = [(0.53, 0.9), (0.5, 0.8), (0.51, 0.8), (0.2, 0.3), (0.21, 0.3002), (0.5, None), (0.2, float("nan")), (0.9, 0.95)]
    dets = spark.createDataFrame([(i, "r", "d/val/images/a.png", 0, x, 0.5 if x > 0.4 else 0.2, *([0.2, 0.2] if x > 0.4 else [0.1, 0.1]), c)
                                  for i, (x, c) in enumerate(rows)] * 2, SCHEMAS["detections"])
    matched, truth = V.written_matches(dets, V.parsed_boxes(labels))
    hits = V.greedy_hits(matched, V.IOU_STEPS)
    got = {r.det_id: (r.taken, r.hit) for r in hits.collect()}
    assert len(got) == hits.count() == len(rows)
    ious = {r.det_id: (r.best_line, r.best_iou, r.confidence) for r in matched.collect()}
    # without a confidence a prediction comes first, with NaN last
    order = sorted(ious, key=lambda i: (ious[i][2] is not None, ious[i][2] != ious[i][2], -(ious[i][2] or 0) if ious[i][2] == ious[i][2] else 0, i))
    for step, t in enumerate(V.IOU_STEPS):
        claimed = set()
        for i in order:
            line, iou, _ = ious[i]
            hit = iou >= t and line not in claimed
            claimed |= {line} if hit else set()
            assert hit == (got[i][0] <= step < sum(got[i])), (i, t)
    plan = V.average_precision(hits, V.truth_counts(truth))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan and "unboundedfollowing" not in plan.lower()
