"""Data quality checks on the source tables. Each check returns its findings as rows and never fails a run."""
