"""pointflow: exact nearest-neighbour classification and (bisecting) k-means on Spark.

Every operator is a plain DataFrame-in, DataFrame-out function built from Spark's
own expressions, so Catalyst plans, prunes and code-generates the work:

* ``pointflow.functions``  column expressions: distances, hashing, parsing, report text
* ``pointflow.sources``    table loaders with quarantine, text-line readers, sinks
* ``pointflow.operators``  kNN joins and votes, centroid assignment and statistics, sampling
* ``pointflow.plans``      iterative plans: Lloyd k-means, two-means, bisecting k-means
* ``pointflow.streaming``  micro-batch classification and assignment with exactly-once output
* ``pointflow.jobs``       ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
