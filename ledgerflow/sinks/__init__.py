"""Writers: period-replacing table writes, CSV and Parquet exports, logs."""
