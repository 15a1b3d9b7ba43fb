"""Batch jobs that update the service's tables. Each is safe to rerun after a crash."""
