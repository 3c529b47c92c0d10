"""Input sources for the jobs: Parquet tables, downloaded files and lookup lists."""
