"""Row keys of the published results, used to line up rows in comparisons."""

KEYS = {
    "ingest_price_bars": ["ticker", "date"],
    "upsert_price_bars": ["ticker", "date"],
    "stream_bar_ingest": ["ticker", "date"],
    "price_bar_rejects": ["raw_ticker", "ticker", "date", "loaded_at", "reason"],
    "export_prices_csv": ["date", "ticker"],
    "lookback_window_bars": ["ticker", "date"],
    "portfolio_members": ["portfolio_id", "ticker"],
    "portfolio_calendar": ["portfolio_id", "date"],
    "asof_closes": ["portfolio_id", "date", "ticker"],
    "close_matrix": ["portfolio_id", "date"],
    "resolved_strategy_params": ["request_id"],
    "technical_indicators": ["ticker", "date"],
    "ma_crossover_signals": ["request_id", "ticker", "date"],
    "momentum_signals": ["request_id", "ticker", "date"],
    "mean_reversion_signals": ["request_id", "ticker", "date"],
    "breakout_signals": ["request_id", "ticker", "date"],
    "trade_ledger": ["request_id", "seq"],
    "equity_curve": ["request_id", "date"],
    "buy_and_hold_trades": ["request_id", "ticker"],
    "buy_and_hold_curve": ["request_id", "date"],
    "daily_returns": ["request_id", "date"],
    "drawdown_series": ["request_id", "date"],
    "performance_summary": ["request_id"],
    "backtest_summary": ["request_id"],
    "multi_strategy_comparison": ["portfolio_id", "strategy"],
    "comparison_counts": ["portfolio_id"],
    "comparison_curves": ["request_id", "series", "date"],
    "strategy_leaderboard": ["strategy"],
    "ma_window_grid_search": ["portfolio_id", "short_window", "long_window"],
    "stream_crossover_signals": ["ticker", "date"],
    "detection_dataset_profile": ["dataset", "split"],
    "objects_per_image": ["dataset", "split", "stem"],
    "object_count_stats": ["dataset"],
    "image_label_pairs": ["image_path"],
    "parsed_label_boxes": ["dataset", "split", "stem", "line_no"],
    "label_boxes_pixels": ["image_path", "line_no"],
    "sample_images": ["dataset", "rank"],
    "fallback_validation_split": ["image_path"],
    "publish_detection_dataset": ["image_path"],
    "detections_per_image": ["run_id", "image_path"],
    "detection_precision_recall": ["run_id"],
    "detection_map": ["run_id"],
    "detector_run_comparison": ["run_id"],
    "append_run_records": ["run_id", "key", "step"],
    "run_search": ["run_id"],
    "clean_metric_keys": ["run_id", "name"],
    "early_stopping_summary": ["run_id"],
    "best_trial": ["experiment_id"],
    "best_detector_run": ["experiment_id"],
    "runs_with_weights": ["run_id"],
    "promote_best_run": ["name"],
    "stream_latest_metrics": ["run_id", "key"],
    "stream_metric_windows": ["run_id", "key", "window_start"],
    "class_balance": ["label"],
    "train_valid_test_split": ["dataset", "id"],
    "feature_moments": ["dataset", "feature"],
    "standardized_features": ["dataset", "id"],
    "confusion_matrix": ["model", "actual", "predicted"],
    "return_quantiles_approx": ["ticker"],
    "active_tickers_per_month_approx": ["month"],
    "box_size_quantiles_approx": ["dataset"],
}
