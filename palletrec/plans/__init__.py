"""Stored jobs: feed jobs, reports, exports, invoice landing and the
restartable full reconciliation run."""
