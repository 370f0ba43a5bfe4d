"""Ready-made queries over a folder of Parquet tables.

Each is a function of a session and that folder. Whatever it stores goes to new places below the
shared scratch folder. Where SQL can say what a query returns, a constant `<NAME>_SQL` beside the
query does so, and the tests hold the query to it.
"""
