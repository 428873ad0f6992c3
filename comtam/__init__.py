"""comtam: a PySpark lakehouse for restaurant point-of-sale data.

Landed database snapshots and change-data-capture messages are cleaned into
silver tables (type 2 history for master data, insert-only transactions) and
published as a star schema in gold (versioned dimensions plus an order-line
fact). Every job is expressed with the DataFrame, SQL and Structured Streaming
APIs so Catalyst plans it and the cluster scales it.

Layout:

* ``functions``  column expressions (phone cleaning, surrogate keys, dates)
* ``operators``  DataFrame transforms (CDC decoding, cleaning, joins, merges)
* ``sources``    readers and writers (landed tables, lakehouse tables, JDBC, CSV)
* ``plans``      the table-building jobs and the reports built on them
* ``streaming``  Structured Streaming jobs over the change logs
"""

__version__ = "0.1.0"
