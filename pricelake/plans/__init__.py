"""Jobs and reports over the delivered tables.

Each public function takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds the
delivered Parquet tables, and returns a DataFrame (jobs also write their zones).
"""
