"""Jobs: operators bound to the corpus tables, each a function of (spark, tables_dir).

Modules also carry oracle SQL (DuckDB dialect, tables as views under their names)
stating what a job returns, used by the test suite as an independent check.
"""
