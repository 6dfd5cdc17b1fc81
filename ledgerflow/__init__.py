"""ledgerflow: ledger and warehouse analytics on Spark.

The package loads bank extracts into typed tables, computes daily account
turnover and monthly trial balances (Form 101) with point-in-time dimensions
and currency conversion, keeps an account mirror current from numbered delta
directories in batch or streaming mode, and offers summary, quality and audit
queries.  Everything is expressed with the DataFrame, SQL and Structured
Streaming APIs so that Catalyst and AQE plan the work.

Layout:

* ``sources``   readers for Parquet tables, CSV extracts, delta folders, JDBC
* ``sinks``     CSV / Parquet writers and period-replacing table writes
* ``functions`` column expressions (dates, money, text)
* ``operators`` reusable DataFrame-to-DataFrame building blocks
* ``plans``     the end-to-end jobs users call
* ``streaming`` the Structured Streaming variants of those jobs
"""

__version__ = "0.1.0"
