"""Where cells go: text lines, sorted Parquet files, and the target table they are attached to."""
