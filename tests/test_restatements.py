"""Cases in which a job once failed or lost rows: odd inputs, ties and tables kept as folders."""

import datetime as dt


from tidemark.operators import vision as V
from tidemark.operators.catalog import resolve_params
from tidemark.operators.custom import volume_surge_code
from tidemark.plans import experiments, vision
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import bars as stream_bars
from tidemark.streaming import metrics as stream_metrics


def test_streams_read_tables_kept_as_folders(spark, sf0001, tmp_path):
    for table in ("bars", "metric_log"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (stream_bars.stream_bar_ingest, stream_metrics.stream_latest_metrics):
        whole, parts = job(spark, sf0001), job(spark, str(tmp_path))
        assert whole.count() == parts.count() > 0
        assert whole.exceptAll(parts).isEmpty()


def test_later_delivery_wins_a_tie_with_the_greater_value(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame([("r", 1)], "run_id string, experiment_id long")
    runs = spark.createDataFrame([], SCHEMAS["runs"]).unionByName(runs, allowMissingColumns=True)
    store = f"{tmp_path}/store"
    for value in (1.0, 2.0, 2.0):
        rows = spark.createDataFrame([("r", "k", 1, value, at)], SCHEMAS["metric_log"])
        experiments.append_metric_records(spark, store, rows, runs)
    assert [r.value for r in experiments.read_metric_store(spark, store).collect()] == [2.0]
    assert spark.read.parquet(store).count() == 2


def test_missing_strategy_is_unknown(spark):
    request = spark.createDataFrame([], SCHEMAS["backtest_requests"]).unionByName(
        spark.createDataFrame([(1,)], "request_id long"), allowMissingColumns=True)
    assert resolve_params(request).first().status == "unknown_strategy"


def test_far_out_box_has_no_corners_and_stops_nothing(spark):
    images = spark.createDataFrame([("d/train/images/a.png", 10, None, 100, 200)], SCHEMAS["images"])
    files = spark.createDataFrame([("d/train/labels/a.txt", "0 1e9 0.5 0.1 0.1\n0 0.5 0.5 0.1 0.1", None)], SCHEMAS["label_files"])
    rows = V.boxes_to_pixels(V.parsed_boxes(files), images).orderBy("line_no").collect()
    assert [r.x1 is None for r in rows] == [True, False]


def test_numeric_dataset_name_stays_text(spark, tmp_path):
    images = spark.createDataFrame([("007/train/images/a.png", 10, None, 100, 200)], SCHEMAS["images"])
    files = spark.createDataFrame([("007/train/labels/a.txt", "0 0.5 0.5 0.1 0.1", None)], SCHEMAS["label_files"])
    assert vision.publish_dataset(spark, images, files, f"{tmp_path}/out").first().dataset == "007"


def test_volume_surge_follows_the_close_on_unusual_days():
    import pandas as pd

    bars = pd.DataFrame({"date": range(6), "close": [1, 1, 1, 2, 2, 1.0], "volume": [10, 10, 10, 50, 10, 60.0]})
    out = volume_surge_code(bars, {"lookback": 3, "order_size": 4.0})
    assert out.values.tolist() == [[3, "BUY", 4.0], [5, "SELL", 0.0]]


def test_replayed_missing_values_are_stored_once(spark, sf0001, tmp_path):
    runs, store = spark.read.parquet(f"{sf0001}/runs.parquet"), str(tmp_path / "store")
    run, at = runs.first().run_id, dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(run, "loss", 1, float("nan"), at), (run, "loss", 2, None, at), (run, "loss", 3, 0.5, at)], SCHEMAS["metric_log"])
    for _ in range(3):
        experiments.append_metric_records(spark, store, rows, runs)
    assert spark.read.parquet(store).count() == 3
