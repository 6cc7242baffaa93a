"""Retail sales and inventory analytics on Spark.

The package turns a shop's point-of-sale tables (catalog, stock, orders, order
lines) and its raw feeds (till clicks, payments, stock moves, catalog form
submissions, JSON order requests) into reports, cleaned tables and the next
versions of the mutable tables. Every job is a DataFrame plan; nothing is
collected to the Spark driver.

Layout:
    functions  column expressions shared by the jobs (search, money, stock bands)
    sources    typed reads of the shop tables, JSON request parsing, exports
    operators  the DataFrame -> DataFrame jobs, grouped by business area
    plans      whole batch jobs that read tables, run operators and publish
               several outputs together
    streaming  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
