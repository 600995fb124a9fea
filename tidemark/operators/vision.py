"""Detection datasets: file profiles, label parsing, splits and detection scoring.

Label files are parsed with built-in string functions (no Python).  Matching
predictions to truths never forms all pairs of an image: boxes are placed on
a coarse grid of cells they overlap and joined by cell, so only boxes that
can intersect meet.  Greedy VOC matching reduces to grouped aggregates: each
prediction's best truth does not depend on other predictions, and a truth is
claimed by the most confident prediction that chose it with enough overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark import session as SESSION
from tidemark.functions import boxes as BX
from tidemark.functions import paths as PA
from tidemark.operators.ranking import exact_rank

GRID = 16               # cells per unit of normalized width and height
GRID_CLAMP = (-1, GRID + 1)
AP_BUCKETS = 4096       # confidence buckets of the two-level AP scan
IOU_STEPS = [round(0.5 + 0.05 * i, 2) for i in range(10)]
CLASS_NAMES = ["particle"]  # the single class of the published datasets


def image_index(images: DataFrame) -> DataFrame:
    """Every listed file with dataset, split, stem, extension and an image flag."""
    p = F.col("path")
    return images.select("path", PA.dataset_of(p).alias("dataset"), PA.split_of(p).alias("split"),
                         PA.file_name(p).alias("file_name"), PA.stem(p).alias("stem"),
                         PA.extension(p).alias("ext"), PA.is_image(p).alias("is_image"), "height", "width")


def label_index(label_files: DataFrame) -> DataFrame:
    p = F.col("path")
    return label_files.select(F.col("path").alias("label_path"), PA.dataset_of(p).alias("dataset"),
                              PA.split_of(p).alias("split"), PA.stem(p).alias("stem"), "content")


def dataset_profile(images: DataFrame, label_files: DataFrame) -> DataFrame:
    idx = image_index(images)
    stems = label_index(label_files).select("dataset", "split", "stem").distinct().withColumn("_lab", F.lit(True))
    img = F.col("is_image")
    readable = img & F.col("height").isNotNull()
    return (idx.join(stems, ["dataset", "split", "stem"], "left")
            .groupBy("dataset", "split").agg(
                F.count("*").alias("file_count"),
                F.count_if(img).alias("image_count"),
                F.count_if(img & F.col("height").isNull()).alias("unreadable"),
                F.array_sort(F.collect_set(F.when(img, F.col("ext")))).alias("formats"),
                F.count_distinct(F.when(readable, F.struct("height", "width"))).alias("sizes"),
                F.count_if(img & F.col("_lab").isNotNull()).alias("labelled")))


def objects_per_file(label_files: DataFrame) -> DataFrame:
    """Raw line count of each label file (blank and malformed lines included)."""
    c = F.col("content")
    newlines = F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(c) > 0) & ~c.endswith("\n"), F.lit(1)).otherwise(F.lit(0))
    return label_index(label_files).select("dataset", "split", "stem",
                                           (newlines + tail).cast("bigint").alias("object_count"))


def object_count_stats(counts: DataFrame) -> DataFrame:
    return (counts.filter(F.col("split") == "train").groupBy("dataset").agg(
        F.count("*").alias("files"), F.sum("object_count").alias("total"),
        F.avg("object_count").alias("mean"), F.stddev_pop("object_count").alias("std"),
        F.min("object_count").alias("min"), F.max("object_count").alias("max")))


def label_lines(label_files: DataFrame) -> DataFrame:
    """(dataset, split, stem, label_path, line_no, line) without the empty piece after a final newline."""
    idx = label_index(label_files)
    exploded = idx.select("dataset", "split", "stem", "label_path", "content",
                          F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "line"))
    last_piece = F.col("pos") == F.size(F.split(F.col("content"), "\n", -1)) - 1
    return (exploded.filter(~(last_piece & (F.col("line") == "")))
            .select("dataset", "split", "stem", "label_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def parsed_boxes(label_files: DataFrame) -> DataFrame:
    """Accepted box lines: short lines are skipped, malformed lines rejected alone."""
    tok = BX.tokens(F.col("line"))
    lines = label_lines(label_files).withColumn("_tok", tok).filter(F.size("_tok") >= 5)
    good = lines.filter(BX.box_fields_ok(F.col("_tok")))
    t = lambda i: F.element_at(F.col("_tok"), i)
    return good.select("dataset", "split", "stem", "label_path", "line_no",
                       t(1).cast("int").alias("class_id"),
                       *[t(i + 2).cast("double").alias(c) for i, c in enumerate(["x_center", "y_center", "box_w", "box_h"])])


def image_label_pairs(images: DataFrame, label_files: DataFrame) -> DataFrame:
    idx = image_index(images).filter("is_image")
    labels = label_index(label_files).select("dataset", "split", "stem", "label_path")
    return (idx.join(labels, ["dataset", "split", "stem"], "left")
            .select(F.col("path").alias("image_path"), "dataset", "split", "stem", "label_path",
                    F.col("label_path").isNotNull().alias("has_labels")))


def boxes_to_pixels(boxes: DataFrame, images: DataFrame) -> DataFrame:
    """Integer pixel corners, truncated toward zero at both steps; nothing clipped.

    A corner beyond the range of an integer is null.
    """
    img = (image_index(images).filter(F.col("is_image") & F.col("height").isNotNull())
           .select("dataset", "split", "stem", F.col("path").alias("image_path"), "height", "width"))
    j = boxes.join(img, ["dataset", "split", "stem"])
    xc = (F.col("x_center") * F.col("width")).try_cast("int")
    yc = (F.col("y_center") * F.col("height")).try_cast("int")
    w = (F.col("box_w") * F.col("width")).try_cast("int")
    h = (F.col("box_h") * F.col("height")).try_cast("int")
    return j.select("image_path", "line_no", "class_id",
                    (xc - w / 2).try_cast("int").alias("x1"), (yc - h / 2).try_cast("int").alias("y1"),
                    (xc + w / 2).try_cast("int").alias("x2"), (yc + h / 2).try_cast("int").alias("y2"))


def sample_images(images: DataFrame, n: int = 6) -> DataFrame:
    """First n training PNG files by path per dataset, TIFF when a dataset has no PNG."""
    train = image_index(images).filter(F.col("split") == "train")
    has_png = train.groupBy("dataset").agg(F.max((F.col("ext") == ".png").cast("int")).alias("_png"))
    chosen = (train.join(has_png, "dataset")
              .filter(F.when(F.col("_png") == 1, F.col("ext") == ".png").otherwise(F.col("ext") == ".tif")))
    w = Window.partitionBy("dataset").orderBy("path")
    return (chosen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("dataset", F.col("rank").cast("int").alias("rank"), "path"))


def fallback_split(images: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Final split of each accepted image: datasets without 'val' images move the
    first floor(fraction * n) training images, in file-name order, to 'val'."""
    acc = image_index(images).filter("is_image").select(
        F.col("path").alias("image_path"), "dataset", "stem", "split", "file_name")
    has_val = acc.groupBy("dataset").agg(F.max((F.col("split") == "val").cast("int")).alias("_val"))
    acc = acc.join(has_val, "dataset")
    movable = acc.filter((F.col("_val") == 0) & (F.col("split") == "train"))
    n = movable.groupBy("dataset").agg(F.count("*").alias("_n"))
    ranked = exact_rank(movable, ["dataset"], ["file_name", "image_path"]).join(n, "dataset")
    moved = ranked.select("image_path", "dataset", "stem", "split",
                          F.when(F.col("pos") <= F.floor(F.col("_n") * fraction), "val").otherwise("train").alias("final_split"))
    kept = (acc.filter(~((F.col("_val") == 0) & (F.col("split") == "train")))
            .select("image_path", "dataset", "stem", "split", F.col("split").alias("final_split")))
    return moved.unionByName(kept)


# ---------------------------------------------------------------- detection scoring


def _cells(x1: str, y1: str, x2: str, y2: str):
    lo, hi = GRID_CLAMP
    cell = lambda v: F.least(F.greatest(F.floor(F.col(v) * GRID), F.lit(lo)), F.lit(hi)).cast("int")
    return F.explode(F.flatten(F.transform(
        F.sequence(cell(x1), cell(x2)),
        lambda cx: F.transform(F.sequence(cell(y1), cell(y2)), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))))))


def scored_images(detections: DataFrame) -> DataFrame:
    return detections.select("run_id", "image_path").distinct()


def predictions(detections: DataFrame) -> DataFrame:
    """Distinct predicted boxes (rows equal in det_id are copies) with corners."""
    return (detections.dropDuplicates(["run_id", "det_id"])
            .select("run_id", "det_id", "image_path", "class_id", "confidence",
                    *BX.corners(F.col("x_center"), F.col("y_center"), F.col("box_w"), F.col("box_h"), "p_")))


def truths(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Label boxes of every scored image of every run.

    The boxes are parsed out of texts, many to a file, so the size of the files is no
    measure of them: they are joined by a shuffle and never gathered for a broadcast.
    """
    imgs = scored_images(detections).select("run_id", "image_path", PA.dataset_of(F.col("image_path")).alias("dataset"),
                                            PA.split_of(F.col("image_path")).alias("split"),
                                            PA.stem(F.col("image_path")).alias("stem"))
    return (imgs.join(boxes.hint("merge"), ["dataset", "split", "stem"])
            .select("run_id", "image_path", "class_id", "line_no",
                    *BX.corners(F.col("x_center"), F.col("y_center"), F.col("box_w"), F.col("box_h"), "t_")))


def best_truths(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """Each prediction's truth of highest IoU in its image and class (ties to the lower line).

    Both sides of the joins grow with the predictions, so neither is gathered for a broadcast.
    """
    pc = preds.select("*", _cells("p_x1", "p_y1", "p_x2", "p_y2").alias("c")).select("*", "c.cx", "c.cy").drop("c")
    tc = truth.select("*", _cells("t_x1", "t_y1", "t_x2", "t_y2").alias("c")).select("*", "c.cx", "c.cy").drop("c")
    pairs = (pc.join(tc.hint("merge"), ["run_id", "image_path", "class_id", "cx", "cy"])
             .select("run_id", "det_id", "line_no", BX.iou("p_", "t_").alias("iou"))
             .filter(F.col("iou") > 0))
    best = (pairs.groupBy("run_id", "det_id")
            .agg(F.max_by(F.struct("line_no", "iou"), F.struct("iou", -F.col("line_no"))).alias("b")))
    return (preds.select("run_id", "det_id", "image_path", "class_id", "confidence")
            .join(best.hint("merge"), ["run_id", "det_id"], "left")
            .select("run_id", "det_id", "image_path", "class_id", "confidence",
                    F.col("b.line_no").alias("best_line"), F.coalesce(F.col("b.iou"), F.lit(0.0)).alias("best_iou")))


def written_matches(detections: DataFrame, boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`best_truths` of all predictions, and the truths, written once for several scores."""
    truth = SESSION.materialize(detections.sparkSession, truths(detections, boxes), "scored_truths")
    return SESSION.materialize(detections.sparkSession, best_truths(predictions(detections), truth), "best_truths"), truth


def greedy_hits(matched: DataFrame, thresholds: list[float]) -> DataFrame:
    """Each prediction with ``hit``, the number of rising IoU thresholds at which it is a hit, and ``taken``.

    A prediction is a hit at t when its best IoU reaches t and it is the most
    confident (then lowest det_id) prediction that chose the same truth with
    IoU >= t; every other prediction is a false positive. So more confident rivals
    take the truth at the lowest ``taken`` thresholds, and the hits follow these.
    """
    rivals = (Window.partitionBy("run_id", "image_path", "class_id", "best_line")
              .orderBy(-F.col("confidence"), "det_id").rowsBetween(Window.unboundedPreceding, -1))
    reached = lambda iou: sum((F.coalesce(iou >= float(t), F.lit(False)).cast("int") for t in thresholds), F.lit(0))
    return (matched.withColumn("_rival", F.max("best_iou").over(rivals)).withColumn("taken", reached(F.col("_rival")))
            .select("run_id", "det_id", "image_path", "class_id", "confidence", "taken",
                    F.greatest(reached(F.col("best_iou")) - F.col("taken"), F.lit(0)).alias("hit")))


def truth_counts(truth: DataFrame) -> DataFrame:
    return truth.groupBy("run_id", "class_id").agg(F.count("*").alias("n_truth"))


def precision_recall(detections: DataFrame, boxes: DataFrame, conf: float = 0.25, iou: float = 0.5,
                     matches: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Precision and recall per run above a confidence; ``matches`` are those of :func:`written_matches`, if at hand."""
    sure = F.col("confidence") >= conf
    if matches is None:
        truth = truths(detections, boxes)
        matched = best_truths(predictions(detections).filter(sure), truth)
    else:
        matched, truth = matches[0].filter(sure), matches[1]
    hits = greedy_hits(matched, [iou])
    per_class = (hits.groupBy("run_id", "class_id").agg(F.count("*").alias("_p"), F.sum("hit").alias("_h"))
                 .join(truth_counts(truth), ["run_id", "class_id"], "full")
                 .fillna(0, ["_p", "_h", "n_truth"]))
    prec = F.when(F.col("_p") > 0, F.col("_h") / F.col("_p")).otherwise(F.lit(0.0))
    rec = F.when(F.col("n_truth") > 0, F.col("_h") / F.col("n_truth")).otherwise(F.lit(0.0))
    runs = detections.select("run_id").distinct()
    agg = per_class.groupBy("run_id").agg(
        F.avg(F.when(F.col("n_truth") > 0, prec)).alias("precision"),
        F.avg(F.when(F.col("n_truth") > 0, rec)).alias("recall"),
        F.sum("n_truth").cast("bigint").alias("truths"), F.sum("_p").cast("bigint").alias("predictions"))
    return runs.join(agg.hint("merge"), "run_id", "left").select(
        "run_id", F.coalesce("precision", F.lit(0.0)).alias("precision"), F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("truths", F.lit(0)).cast("bigint").alias("truths"),
        F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"))


def operating_points(detections: DataFrame, boxes: DataFrame, iou: float = 0.5) -> DataFrame:
    """Confidence cut of highest F1 per run, the highest such cut on a tie.

    A hit stays one under every lower cut, since less confident predictions never
    take its truth, so one matching serves all cuts. Hits and predictions above each
    confidence are running totals in two levels: within a range of confidences, and
    over the ranges of a run. Predictions with a NaN confidence are left out.
    """
    preds = predictions(detections).where(~F.isnan("confidence"))
    truth = truths(detections, boxes)
    each = (greedy_hits(best_truths(preds, truth), [iou]).groupBy("run_id", "confidence")
            .agg(F.count("*").alias("n"), F.sum("hit").alias("h")).withColumn("part", F.floor(F.col("confidence") * AP_BUCKETS)))
    inner = Window.partitionBy("run_id", "part").orderBy(F.desc("confidence")).rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("run_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    above = (each.groupBy("run_id", "part").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
             .select("run_id", "part", *[F.coalesce(F.sum(c).over(outer), F.lit(0)).alias(f"{c}_above") for c in ("n", "h")]))
    total = truth.groupBy("run_id").agg(F.count("*").alias("truths"))
    cuts = (each.select("run_id", "part", "confidence", F.sum("n").over(inner).alias("n"), F.sum("h").over(inner).alias("h"))
            .join(above, ["run_id", "part"]).join(total, "run_id", "left")
            .select("run_id", "confidence", (F.col("n") + F.col("n_above")).alias("n"), (F.col("h") + F.col("h_above")).alias("h"),
                    F.coalesce("truths", F.lit(0)).alias("truths")))
    f1 = 2 * F.col("h") / (F.col("n") + F.col("truths"))
    best = cuts.groupBy("run_id").agg(F.max(F.struct(f1.alias("f1"), "confidence", "n", "h", "truths")).alias("b"))
    return best.select("run_id", F.col("b.confidence").alias("confidence_cut"), "b.f1", (F.col("b.h") / F.col("b.n")).alias("precision"),
                       F.when(F.col("b.truths") > 0, F.col("b.h") / F.col("b.truths")).otherwise(F.lit(0.0)).alias("recall"),
                       F.col("b.n").alias("predictions"))


def average_precision(hits: DataFrame, truth_n: DataFrame) -> DataFrame:
    """All-point interpolated AP per (run_id, class_id, t), from :func:`greedy_hits` at ``IOU_STEPS``.

    Predictions of a run and class are ranked by (confidence desc, det_id)
    across all images.  The running hit count and the precision envelope
    (running max from the right) are computed in two levels: inside
    confidence buckets with windows, and across buckets from a small table of
    bucket totals, so a run with most of the predictions is still spread over
    many tasks.  The totals grow with the runs and are joined without a broadcast.

    The ranks are the same at every threshold, so a prediction stays one row with a
    column for each. Precision peaks at hits, so the envelope needs no other rows.
    """
    g, bucket = ["run_id", "class_id"], ["run_id", "class_id", "_cb"]
    hit = {f"_{i}": (F.col("taken") <= i) & (F.col("taken") + F.col("hit") > i) for i in range(len(IOU_STEPS))}
    rows = hits.select(*g, "det_id", "confidence", "taken", "hit", F.floor(F.col("confidence") * AP_BUCKETS).cast("long").alias("_cb"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    falling = Window.partitionBy(*bucket).orderBy(F.desc("confidence"), "det_id").rowsBetween(*so_far)
    # a frame that ends at the last row is summed anew for each row, so the envelope runs upwards
    rising = Window.partitionBy(*bucket).orderBy("confidence", F.desc("det_id")).rowsBetween(*so_far)
    higher = Window.partitionBy(*g).orderBy(F.desc("_cb")).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*g).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)

    totals = rows.groupBy(*bucket).agg(F.count("*").alias("_n"), *[F.count_if(h).alias(f"_h{t}") for t, h in hit.items()])
    above = totals.select(*bucket, *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(c) for c in totals.columns[3:]])
    rank = F.col("_n") + F.count("*").over(falling)
    prec = rows.join(above.hint("merge"), bucket).select(
        *bucket, "confidence", "det_id", *[F.when(h, (F.col(f"_h{t}") + F.count_if(h).over(falling)) / rank).alias(f"_p{t}") for t, h in hit.items()])
    best = prec.groupBy(*bucket).agg(*[F.max(f"_p{t}").alias(f"_b{t}") for t in hit])
    later = best.select(*bucket, *[F.max(f"_b{t}").over(lower).alias(f"_later{t}") for t in hit])
    env = prec.select(*bucket, *[F.when(F.col(f"_p{t}").isNotNull(), F.max(f"_p{t}").over(rising)).alias(f"_e{t}") for t in hit])
    interpolated = [F.when(F.col(f"_e{t}").isNotNull(), F.greatest(f"_e{t}", f"_later{t}")) for t in hit]
    summed = env.join(later.hint("merge"), bucket).groupBy(*g).agg(*[F.sum(p).alias(f"_s{t}") for t, p in zip(hit, interpolated)])
    ap = [F.struct(F.lit(float(step)).alias("t"), (F.coalesce(f"_s{t}", F.lit(0.0)) / F.col("n_truth")).alias("ap")) for t, step in zip(hit, IOU_STEPS)]
    return truth_n.filter(F.col("n_truth") > 0).join(summed, g, "left").select(*g, F.inline(F.array(*ap)))


def mean_average_precision(detections: DataFrame, boxes: DataFrame, matches: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """mAP per run; ``matches`` are those of :func:`written_matches`, if at hand."""
    matched, truth = matches or written_matches(detections, boxes)
    # the scan over confidences reads the hits several times, so they are written
    hits = SESSION.materialize(detections.sparkSession, greedy_hits(matched, IOU_STEPS).drop("image_path"), "detection_hits")
    ap = average_precision(hits, truth_counts(truth))
    per_t = ap.groupBy("run_id", "t").agg(F.avg("ap").alias("_m"))
    maps = per_t.groupBy("run_id").agg(
        F.max(F.when(F.col("t") == 0.5, F.col("_m"))).alias("map50"), F.avg("_m").alias("map50_95"))
    return detections.select("run_id").distinct().join(maps.hint("merge"), "run_id", "left")


def detections_per_image(detections: DataFrame, images: DataFrame) -> DataFrame:
    """Boxes per run and image of the run's datasets, 0 for images without a box."""
    det = detections.select("run_id", "det_id", "image_path", PA.dataset_of(F.col("image_path")).alias("dataset"))
    run_sets = det.select("run_id", "dataset").distinct()
    imgs = image_index(images).filter("is_image").select("dataset", F.col("path").alias("image_path"))
    counts = det.groupBy("run_id", "image_path").agg(F.count_distinct("det_id").alias("_b"))
    return (run_sets.join(imgs, "dataset").join(counts, ["run_id", "image_path"], "left")
            .select("run_id", "image_path", F.coalesce(F.col("_b"), F.lit(0)).cast("bigint").alias("boxes")))
