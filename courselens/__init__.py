"""courselens: analytics for an online-course platform as Spark jobs.

Subpackages: ``sources`` (table schemas, file readers and sinks),
``functions`` (business rules and parsing as Column expressions),
``operators`` (joins, rankings and other reusable DataFrame steps), ``ml``
(splits, encoders and metrics), ``plans`` (the batch jobs) and ``streaming``
(feeds and streaming jobs).  ``courselens.jobs.all_jobs()`` lists every job.
"""
