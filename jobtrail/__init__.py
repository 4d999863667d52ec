"""jobtrail: Spark jobs over the telemetry of containerised multi-step jobs.

The package turns raw Docker and Kubernetes events and container output into
status, log and workflow tables, and answers the questions a platform team asks
of them (how did every job end, which steps are stuck, which logs are noisy).
Every operator is a DataFrame transformation that covers all jobs at once.

Layout:

* ``functions``  -- Column expressions shared by the operators (naming rules,
  content ids, shard hashing, time parsing, severity rules, tokens).
* ``sources``    -- table schemas and readers, stream-entry decoding, sinks.
* ``operators``  -- DataFrame -> DataFrame jobs grouped by domain.
* ``plans``      -- ready-made queries of ``(spark, data_dir)`` that read the
  tables and compose operators; each may carry a reference SQL text beside it.
* ``streaming``  -- Structured Streaming forms of the operators.
"""

__version__ = "0.1.0"
