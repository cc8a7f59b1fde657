"""End-to-end queries and jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; jobs that write results take output paths as arguments.
"""
