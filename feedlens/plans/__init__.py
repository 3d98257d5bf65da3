"""Named jobs. Each takes (spark, tables_dir), reads the tables it needs
from `tables_dir` and returns the result DataFrame (lazy)."""
