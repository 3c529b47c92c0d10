"""Column functions for parsing dirty data. All use built-in Spark expressions and never raise."""
