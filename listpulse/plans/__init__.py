"""Predefined queries over a warehouse directory, each a function of ``(spark, data_dir)``.

Queries that publish tables accept an ``output`` directory, which defaults to a new directory in the
shared workspace. Each module has a companion ``*_sql`` module with a reference implementation in
DuckDB SQL, which the tests compare the query results against.
"""

from datetime import datetime

# Time of the warehouse's database snapshot, used as the queries' default reference time.
DEFAULT_AS_OF = datetime(2024, 1, 16)
