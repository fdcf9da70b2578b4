"""riskloom: transaction-risk analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   typed readers and writers for the ledger, customer tables,
                request bodies, logs and uploaded files;
* ``functions`` column-level building blocks (scorecards, JSON coercion,
                text helpers, distributed exact quantiles, running sums);
* ``operators`` DataFrame -> DataFrame transformations (preparation,
                scoring, profiling, evaluation, customer tables, text,
                models, monitoring);
* ``plans``     end-to-end jobs of ``(spark, root)`` that read the tables
                under ``root`` and compose the operators;
* ``streaming`` Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.2.0"
