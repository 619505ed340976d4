"""Batch jobs that persist their results: the clean layer, the id ledger, the export and its deltas."""
