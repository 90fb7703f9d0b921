"""Reference SQL for the jobs, in DuckDB's dialect, used by the tests as independent oracles.

Each file states what one job returns as plain SQL over views named like the input tables.
Some files are templates with ``{placeholders}`` filled by ``load``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str, **params: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return text.format(**params) if params else text


def _clean(table: str) -> str:
    return load("clean_book", book=table)


def _table_counts() -> str:
    from tickvol.sources.schemas import SCHEMAS

    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"(SELECT count(*) FROM {table}) AS n_rows, "
                f"(SELECT count({f.name}) FROM {table}) AS n_present"
            )
    return "\n  UNION ALL ".join(parts)


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each deterministic job returns, keyed by job name."""
    naive = load("naive_forecast")
    naive_test = naive.replace("FROM book_train", "FROM book_test")
    feats = load("stock_features", book="book_train", history="stock_id")
    feats_test = load("stock_features", book="book_test", history="stock_id")
    training = load("training_set", features=feats)
    stats = load("price_stats", clean=_clean("book_train"))
    holdout = load("ordered_holdout")
    first_bucket = (
        f"(SELECT min(time_id) FROM ({_clean('book_train')}) f WHERE stock_id = 0)"
    )
    waps = load("priced_snapshots", clean=_clean("book_train"))
    mids = (
        "SELECT stock_id, time_id, seconds_in_bucket AS s, seq, ln((bid_price1 + ask_price1) / 2) AS lp "
        f"FROM ({_clean('book_train')}) WHERE bid_price1 > 0 AND ask_price1 > 0"
    )
    sides = load("trade_direction", clean_trades=_clean("trade_train"), clean_book=_clean("book_train"))
    return {
        "jump_share": load("jump_share", clean=_clean("book_train")),
        "noise_robust_volatility": load("noise_robust_volatility", priced=waps),
        "stock_correlations": load("stock_correlations", moves=load("interval_moves", rows=waps)),
        "trade_direction": sides,
        "price_impact_by_stock": load(
            "price_impact_by_stock", moves=load("interval_moves", rows=mids), sides=sides
        ),
        "naive_forecast": naive,
        "blended_forecast": load("blended_forecast"),
        "naive_forecast_score": load("naive_forecast_score", naive=naive),
        "blended_forecast_score": load("blended_forecast_score", blended=load("blended_forecast")),
        "naive_forecast_error_by_stock": load("naive_forecast_error_by_stock", naive=naive),
        "stock_volatility_persistence": load("stock_volatility_persistence", naive=naive),
        "market_relative_volatility": load("market_relative_volatility", naive=naive),
        "naive_request_forecast": load("naive_request_forecast", naive_test=naive_test),
        "analog_forecast": load("analog_forecast", naive=naive, naive_test=naive_test),
        "stock_features": feats,
        "stock_features_test": feats_test,
        "stock_features_bucket_scope": load(
            "stock_features", book="book_train", history="stock_id, time_id"
        ),
        "training_set": training,
        "scoring_set": load("scoring_set", features=feats_test),
        "model_input_rows": load("model_input_rows", training=training),
        "book_price_stats": stats,
        "trade_stats": load("trade_stats"),
        "target_stats": load("target_stats"),
        "stock_volatility_summary": load("stock_volatility_summary", naive=naive),
        "bucket_features_with_trades": load(
            "bucket_features_with_trades", features=feats, trades=load("trade_stats")
        ),
        "crossed_book_report": load("crossed_book_report", clean=_clean("book_train")),
        "duplicate_snapshot_report": load("duplicate_snapshot_report"),
        "tied_second_report": load("tied_second_report", clean=_clean("book_train")),
        "bucket_row_counts": load(
            "bucket_row_counts",
            clean_book_train=_clean("book_train"),
            clean_book_test=_clean("book_test"),
            clean_trade_train=_clean("trade_train"),
            clean_trade_test=_clean("trade_test"),
        ),
        "missingness_profile": load("missingness_profile"),
        "table_profile": load("table_profile", counts=_table_counts()),
        "feature_table_profile": load("feature_table_profile", features=feats),
        "label_coverage_by_stock": load("label_coverage_by_stock"),
        "unmatched_labels": load("unmatched_labels"),
        "requests_without_book": load("requests_without_book"),
        "distinct_stocks": load("distinct_stocks"),
        "ordered_holdout": holdout,
        "naive_holdout_score": load("naive_holdout_score", holdout=holdout, naive=naive),
        "ingest_book": load(
            "ingest_book", clean_train=_clean("book_train"), clean_test=_clean("book_test")
        ),
        "book_rejects": load("book_rejects"),
        "ingest_trades": load(
            "ingest_trades", clean_train=_clean("trade_train"), clean_test=_clean("trade_test")
        ),
        "ingest_targets": load("ingest_targets"),
        "trade_quote_alignment": load(
            "trade_quote_alignment", clean_trades=_clean("trade_train"), clean_book=_clean("book_train")
        ),
        "bucket_turnover": load(
            "bucket_turnover", clean_trades=_clean("trade_train"), clean_book=_clean("book_train")
        ),
        "late_window_volatility": load("late_window_volatility", clean=_clean("book_train")),
        "trade_volatility": load("trade_volatility", clean=_clean("trade_train")),
        "intraday_volatility_profile": load(
            "intraday_volatility_profile", clean=_clean("book_train")
        ),
        "forecast_comparison": load(
            "forecast_comparison", naive=naive, blended=load("blended_forecast")
        ),
        "ingest_requests": load("ingest_requests"),
        "feature_table_reuse": load("feature_table_reuse", train=feats, test=feats_test),
        "feature_drift_by_split": load(
            "feature_drift_by_split",
            features=load("feature_table_reuse", train=feats, test=feats_test),
        ),
        "upsert_naive_forecast": naive,
        "upsert_stock_features": feats,
        "upsert_targets": training,
        "naive_forecast_streaming": naive,
        "stock_features_streaming": feats,
        "trade_stats_streaming": load("trade_stats"),
        "ingest_book_streaming": load(
            "ingest_book", clean_train=_clean("book_train"), clean_test=_clean("book_test")
        ),
    }
