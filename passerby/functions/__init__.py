"""Row-level expressions that take column names and use only built-in Spark functions."""
