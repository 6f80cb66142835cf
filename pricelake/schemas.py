"""Schemas of the delivered tables and of the zones the jobs write.

Reads always pass an explicit schema: nothing is inferred, so a symbol such as ``007`` stays a
string and a file with an unexpected layout fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
])

# Cell columns of a delivered bar line, as text, in the order the raw zone keeps them.
CELL_COLUMNS = ["date", "open", "high", "low", "close", "volume", "adj_close", "memo"]

BAR_LINES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
)

WATERMARKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("mark", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

MODELS = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("ma_7", T.DoubleType()),
    T.StructField("ma_14", T.DoubleType()),
    T.StructField("ma_30", T.DoubleType()),
    T.StructField("volatility_14", T.DoubleType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("pushed_at", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("status", T.StringType()),
])

TABLES = {
    "load_batches": LOAD_BATCHES,
    "bar_lines": BAR_LINES,
    "watermarks": WATERMARKS,
    "models": MODELS,
    "score_requests": SCORE_REQUESTS,
    "job_runs": JOB_RUNS,
}

# Raw zone: accepted lines as delivered, stamped with their load.
RAW = T.StructType(
    BAR_LINES.fields
    + [
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

# Curated prices: one typed bar per (symbol, bar_ts).
CURATED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# The five model features, in the order models and reports list them.
FEATURES = ["daily_return", "ma_7", "ma_14", "ma_30", "volatility_14"]

INDICATORS = T.StructType(CURATED.fields + [T.StructField(f, T.DoubleType()) for f in FEATURES])

# State of the incremental jobs: one row per stage and symbol in each snapshot.
MARKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("mark_date", T.DateType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

# A month of a symbol: the unit in which bars are shuffled and stored.
MONTH = ["symbol", "year", "month"]

CURATED_COLUMNS = [f.name for f in CURATED.fields]
INDICATOR_COLUMNS = [f.name for f in INDICATORS.fields]
