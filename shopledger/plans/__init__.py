"""Runnable jobs: each reads the shop tables from a folder, runs the operators
with the job's parameters and returns (or publishes) the result.

Every ``run_*`` function takes ``(spark, location, **params)``, where
``location`` is the folder holding the tables.
"""
