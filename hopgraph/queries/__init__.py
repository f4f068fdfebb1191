"""Ready-made queries over a folder of Parquet tables, one function of ``(spark, folder)`` each.

Each module also holds reference SQL (DuckDB dialect, over views named like the tables) that
states what its queries return; the tests compare the two.
"""
