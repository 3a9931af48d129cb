"""tillroll: restaurant sales, loyalty and account-ledger analytics on Spark.

Every analysis is a function from DataFrames to a lazy DataFrame built from
Spark's own joins, aggregates and windows.  Loading, ingestion jobs and
streaming jobs live in ``tillroll.sources`` and ``tillroll.streaming``;
``tillroll.queries`` binds each analysis to a data-set folder.
"""

__version__ = "0.1.0"
