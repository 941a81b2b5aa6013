"""Spark analytics for on-chain agent commerce.

The package decodes identity, reputation, validation and job-escrow event
logs, folds them into state and history tables, and computes reputation,
rankings, hiring-graph measures, supply chains, risk alerts and monitoring
breaches.  Every operator is a DataFrame-to-DataFrame function, so the same
code runs in batch jobs and inside Structured Streaming micro-batches.

Layout:

* ``sources``    declared schemas, table loading, raw log scans
* ``functions``  column expressions: ABI word decoding, scores, ordering
* ``operators``  the relational work: decode, folds, reputation, graph, risk
* ``plans``      runnable jobs over a folder of tables
* ``streaming``  streaming indexers and feeds
"""

__version__ = "0.1.0"
