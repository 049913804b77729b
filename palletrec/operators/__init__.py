"""DataFrame -> DataFrame operators: cleaning, sums, comparisons, filters
and audits.  Each takes already-read tables, so callers decide where data
comes from and where results go."""
