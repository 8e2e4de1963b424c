"""Data quality reports on incoming files, records, rules and runs."""
