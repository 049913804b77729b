"""Pooled-pallet movement reconciliation on Spark.

The package cleans three feeds -- the pool operator's weekly invoice lines and
the extracts of a legacy and an erp order system -- into keyed tables, and
reconciles pallet quantities between the invoices and each order system in
both directions.  Everything is expressed with DataFrame operations so that
Catalyst plans the whole chain and the work is spread over the cluster.

Layout:

* ``palletrec.functions`` -- column expressions (text clean-up, numbers,
  padded keys, mixed-format and spreadsheet-serial dates).
* ``palletrec.sources``   -- table readers with declared schemas, the raw
  invoice-text parser and CSV export.
* ``palletrec.operators`` -- cleaning, strict and lenient sums, the receipt
  map, comparisons, filters and audits (``DataFrame -> DataFrame``).
* ``palletrec.plans``     -- stored jobs: feed jobs, reports, exports,
  invoice landing, the restartable ``reconcile_all`` run.
* ``palletrec.streaming`` -- Structured Streaming over arriving invoices.
"""

__version__ = "0.1.0"
