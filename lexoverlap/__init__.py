"""lexoverlap: compare the vocabulary of large text corpora with Spark.

The package is organised the way a Spark job is written:

* ``functions``  column expressions (tokenising, parsing ranking lines, dates).
* ``sources``    readers and writers for tables and text files.
* ``operators``  DataFrame-in, DataFrame-out building blocks (counting,
                 stopword removal, common-word scoring, top-k, verdicts).
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and returns
                 the job's result DataFrame.
* ``streaming``  Structured Streaming versions of the counting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
