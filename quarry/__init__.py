"""quarry: Spark DataFrame jobs for text corpora, web logs, telecom usage records and social graphs.

The package is organised by role:

* ``quarry.sources``   -- readers and writers (tables, text sinks, archives, small-file scans).
* ``quarry.functions`` -- column expressions shared by many jobs (splitting, strict number and date parsing).
* ``quarry.operators`` -- DataFrame-to-DataFrame operators, usable with ``DataFrame.transform``.
* ``quarry.plans``     -- ready-made jobs of ``(spark, tables_dir)`` that bind operators to the raw line tables.
* ``quarry.streaming`` -- Structured Streaming versions of the jobs whose input keeps arriving.

Every operator is expressed with Spark's own DataFrame functions so that Catalyst plans it and the cluster
scales it; Python code inside tasks is limited to a few Arrow-batched helpers.
"""

__version__ = "0.1.0"
