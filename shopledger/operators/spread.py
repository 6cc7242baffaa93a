"""Shuffles whose tasks hold a bounded number of rows, however large the tables are.

Spark deals every shuffle to ``spark.sql.shuffle.partitions`` tasks, and merges
them again to about one for each core. So the rows that one task sorts or keeps in
a hash table grow with the tables. For large tables the jobs therefore name the
number of tasks themselves, which Spark keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """The number of tasks that share the rows of ``table``. Counting a stored table reads only the footers of its files."""
    return -(-table.count() // ROWS_PER_TASK)


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt to at least ``tasks`` tasks by ``keys``, and to one for each core; unchanged where a single task is enough.

    Joins and groups on the same keys keep to this number, also for the other side of a join.
    """
    if tasks <= 1:
        return df
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
