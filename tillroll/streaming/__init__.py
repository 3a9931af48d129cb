"""Structured Streaming jobs over arriving purchase and ledger files.

Every job reads its feed with the declared schema through the file source, records its
progress in a checkpoint folder, and is written so that a stop and restart at any point
gives the same final tables as an uninterrupted run:

* append-only outputs use Spark's file sink, whose commit log makes each file visible
  exactly once;
* aggregated outputs keep their state in the checkpointed state store and publish table
  versions from ``foreachBatch``; replaying a batch republishes the same content.
"""
