"""Built-in queries. Each takes a SparkSession and the directory of source tables, and returns a DataFrame.

Pass ``Store.as_lake()`` instead of the directory to query an installation's stored tables.

Queries that modify tables write to a scratch store layered over the source tables and return the stored
rows. To persist the changes, run the same job from ``runaudit.jobs`` or ``runaudit.streaming`` against
your own store.
"""
