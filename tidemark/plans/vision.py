"""Detection dataset jobs: profiles, label parsing, splits, publishing and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session as S
from tidemark.operators import vision as V
from tidemark.operators.pixels import PixelDetector, detect_images
from tidemark.sources import image_folder
from tidemark.sources.tables import read_table


def _images(spark, source_dir):
    return read_table(spark, source_dir, "images")


def _labels(spark, source_dir):
    return read_table(spark, source_dir, "label_files")


def detection_dataset_profile(spark, source_dir):
    return V.dataset_profile(_images(spark, source_dir), _labels(spark, source_dir))


def objects_per_image(spark, source_dir):
    return V.objects_per_file(_labels(spark, source_dir))


def object_count_stats(spark, source_dir):
    return V.object_count_stats(V.objects_per_file(_labels(spark, source_dir)))


def image_label_pairs(spark, source_dir):
    return V.image_label_pairs(_images(spark, source_dir), _labels(spark, source_dir))


def parsed_label_boxes(spark, source_dir):
    return V.parsed_boxes(_labels(spark, source_dir)).drop("label_path")


def label_boxes_pixels(spark, source_dir):
    return V.boxes_to_pixels(V.parsed_boxes(_labels(spark, source_dir)), _images(spark, source_dir))


def sample_images(spark, source_dir):
    return V.sample_images(_images(spark, source_dir))


def fallback_validation_split(spark, source_dir):
    return V.fallback_split(_images(spark, source_dir))


def publish_dataset(spark: SparkSession, images: DataFrame, label_files: DataFrame, out: str) -> DataFrame:
    """Publish accepted images with their label boxes by final split, plus manifests.

    Writes ``out/images`` (one row per accepted image, partitioned by dataset
    and split), ``out/labels`` (parsed boxes following their image) and
    ``out/manifests`` (one JSON document per dataset: root, train and val
    folders, class count and names).  Returns the image rows as published.
    """
    split = V.fallback_split(images)
    labels = V.label_index(label_files).select("dataset", "split", "stem", "label_path")
    boxes = V.parsed_boxes(label_files)
    box_n = boxes.groupBy("label_path").agg(F.count("*").alias("_n"))
    rows = (split.join(labels, ["dataset", "split", "stem"], "left")
            .join(box_n, "label_path", "left")
            .select("image_path", "dataset", F.col("final_split").alias("split"), "stem", "label_path",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("boxes")))
    rows.write.partitionBy("dataset", "split").parquet(f"{out}/images")
    # declared types keep names such as 007 as text
    published = spark.read.schema(rows.schema).parquet(f"{out}/images")
    (boxes.join(published.select("label_path", "dataset", "split"), "label_path")
     .drop(boxes["dataset"]).drop(boxes["split"])
     .write.partitionBy("dataset", "split").parquet(f"{out}/labels"))
    manifest = published.select("dataset").distinct().select(
        "dataset",
        F.to_json(F.struct(
            F.concat(F.lit(out + "/images/dataset="), F.col("dataset")).alias("path"),
            F.lit("split=train").alias("train"), F.lit("split=val").alias("val"),
            F.lit(len(V.CLASS_NAMES)).alias("nc"),
            F.array(*[F.lit(n) for n in V.CLASS_NAMES]).alias("names"))).alias("manifest"))
    manifest.write.partitionBy("dataset").text(f"{out}/manifests")
    return published.select("image_path", "dataset", "split", "stem", "label_path", "boxes")


def publish_detection_dataset(spark, source_dir):
    out = S.staging_dir(spark, "published_datasets")
    return publish_dataset(spark, _images(spark, source_dir), _labels(spark, source_dir), out)


def detections_per_image(spark, source_dir):
    return V.detections_per_image(read_table(spark, source_dir, "detections"), _images(spark, source_dir))


def detection_precision_recall(spark, source_dir, conf: float = 0.25):
    return V.precision_recall(read_table(spark, source_dir, "detections"),
                              V.parsed_boxes(_labels(spark, source_dir)), conf=conf)


def detection_operating_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """The confidence cut at which each detection run works best."""
    return V.operating_points(read_table(spark, source_dir, "detections"), V.parsed_boxes(_labels(spark, source_dir)))


def detection_map(spark, source_dir):
    return V.mean_average_precision(read_table(spark, source_dir, "detections"),
                                    V.parsed_boxes(_labels(spark, source_dir)))


def detector_run_comparison(spark, source_dir):
    """Recomputed mAP50, precision and recall beside the values each run logged last."""
    from tidemark.plans.experiments import metric_records
    from tidemark.operators.experiments import latest_metrics
    detections, boxes = read_table(spark, source_dir, "detections"), V.parsed_boxes(_labels(spark, source_dir))
    matches = V.written_matches(detections, boxes)      # boxes are matched once for both scores
    maps = V.mean_average_precision(detections, boxes, matches)
    pr = V.precision_recall(detections, boxes, matches=matches)
    logged = (latest_metrics(metric_records(spark, source_dir))
              .groupBy("run_id").pivot("key", ["metrics/mAP50(B)", "metrics/precision(B)", "metrics/recall(B)"])
              .agg(F.first("value"))
              .toDF("run_id", "logged_map50", "logged_precision", "logged_recall"))
    # a broadcast takes a whole memory page on the driver, however few the runs are
    return (maps.join(pr.hint("merge"), "run_id", "left").join(logged.hint("merge"), "run_id", "left")
            .select("run_id", "map50", "logged_map50",
                    (F.col("map50") - F.col("logged_map50")).alias("gap_map50"),
                    "precision", "logged_precision", "recall", "logged_recall"))


def box_size_quantiles_approx(spark, source_dir):
    from tidemark.operators import sketches
    return sketches.box_area_quantiles(V.parsed_boxes(_labels(spark, source_dir)))


def scan_dataset_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per image file below ``root``: decoded size, label file and number of labelled objects, all from the folder."""
    images, labels = image_folder.image_files(spark, root), image_folder.label_files(spark, root)
    images, labels = S.materialize(spark, images, "folder-images"), S.materialize(spark, labels, "folder-labels")
    sizes = images.withColumnRenamed("path", "image_path")
    return (V.image_label_pairs(images, labels).join(V.objects_per_file(labels), ["dataset", "split", "stem"], "left")
            .join(sizes, "image_path")
            .select("image_path", "dataset", "split", "height", "width", "label_path", F.col("object_count").alias("objects")))


def detect_image_files(spark: SparkSession, root: str, detector: PixelDetector) -> DataFrame:
    """Boxes that ``detector`` finds in each image file below ``root``, as written to a table.

    The table also keeps the error message of each failed file.
    """
    found = S.materialize(spark, detect_images(spark, root, detector), "image-detections")
    return found.drop("error")


def batch_detect(spark, source_dir, detector=None):
    """Every image file through a detector, one row per box or one error row per failed image.

    ``detector`` is a function of an image row (path, height, width) to boxes;
    the default is the library's centre-prior baseline.
    """
    from tidemark.operators import custom as C

    images = V.image_index(_images(spark, source_dir)).filter("is_image")
    return C.run_detector(images, detector or C.center_prior_detector, ["path", "height", "width"])
