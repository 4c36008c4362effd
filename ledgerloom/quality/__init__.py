"""Data-quality checks that gate a run, and audits that diagnose problems in the source feeds."""
