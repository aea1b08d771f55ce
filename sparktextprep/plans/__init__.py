"""Jobs over the project tables.

Each public function takes ``(spark, data_dir)`` - the session and the folder
holding the Parquet tables - and returns the job's result as a lazy
DataFrame. Module-level ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the tests compare the two.
"""
