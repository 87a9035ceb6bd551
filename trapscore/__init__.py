"""Monitoring of the confidence scores that image models publish from edge cameras.

The package turns keyed JSON scoring records (from a topic or a stored dump)
into typed events, low-confidence alerts and tumbling-window summaries, plus the
reports a monitoring team runs over the event archive. Every step is a Spark
DataFrame transformation, so the same code serves batch backfills and
Structured Streaming jobs.

Layout:

* ``functions``  column expressions shared by all jobs (keys, windows, normalisation)
* ``sources``    readers for the record dump, the event archive and the registries
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      batch jobs: load tables, chain operators, write results
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

from trapscore.schemas import EVENT_FIELDS, IDENTITY

__all__ = ["EVENT_FIELDS", "IDENTITY"]
