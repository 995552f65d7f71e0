"""Batch jobs that modify a store or export from it. Each is safe to rerun after an interruption."""
