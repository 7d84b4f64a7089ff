"""Built-in jobs for a ledger warehouse and for the loader's control topic and process log.

Most take a SparkSession and a directory of tables stored as ``<name>.parquet``, and return a
DataFrame. Any writes go to an isolated workspace, so the input tables are never modified.
Jobs that need a database, a stream or a landing directory take a ``Loader`` instead.

Each module has a companion ``*_sql`` module that defines the expected results in DuckDB SQL.
The tests compare each job's output against these reference queries.
"""
