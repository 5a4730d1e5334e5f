"""basketlab: market-basket mining and rule-based recommendation on Spark DataFrames.

The library mines frequent itemsets from checkout baskets, derives association
rules with their confidence, matches the rules against browsing profiles and
recommends the best unheld item(s) per profile.  Every step is a DataFrame
transformation, so Catalyst plans, partitions and shuffles the work.

Layout:

* ``functions``  column expressions (line tokenising, set tests, rounding)
* ``sources``    readers and writers for basket, profile, pattern and answer data
* ``operators``  mining, rules, matching/recommendation, sketches and reports
* ``plans``      whole jobs and the per-table entry points ``(spark, data_dir)``
* ``streaming``  Structured Streaming variants of ingest, counting and scoring
"""

__version__ = "0.1.0"
