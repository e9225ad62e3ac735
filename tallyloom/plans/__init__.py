"""Table-to-table jobs: cohort, ledger hygiene, rating branches, views and maintenance."""
