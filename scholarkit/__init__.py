"""Spark jobs over a relational snapshot of a scholarly graph.

Works, authors, concepts, institutions and venues, with their citation,
authorship, concept, MeSH and hosting links, are read as typed DataFrames;
every job is a DataFrame-to-DataFrame plan that Spark optimises and runs.

Layout:

* ``catalog``     declared table schemas, required columns and list columns
* ``sources``     snapshot, delimited-text and columnar readers and writers
* ``functions``   column expressions (numeric keys, list text, validators, text keys)
* ``operators``   reusable distributed building blocks (pair counting, graph
                  iteration, latest-record merge, MinHash candidates, size-checked joins)
* ``plans``       the analytic jobs, each ``(spark, root, ...) -> DataFrame``
* ``streaming``   Structured Streaming versions of the incremental jobs
"""

__all__ = ["catalog"]
