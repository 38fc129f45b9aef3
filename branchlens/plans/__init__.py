"""Batch jobs.

Every job is a function ``job(spark, source, **options)`` that returns a DataFrame. ``source`` is a folder of
back-office tables or a ``DealerTables``. The options have the same meaning in every job:

``as_of``     the end of the review period (exclusive)
``branches``  one branch code, several, or None for all
``override``  N to review a branch with its whole group, Y to review it alone
``policy``    the name of a built-in policy, the path of a TOML file or a policy object
``output``    the folder under which the job saves its tables; defaults to scratch space

The ``.sql`` file named after a job is its reference query in plain DuckDB SQL. The tests check that the results match.
"""
