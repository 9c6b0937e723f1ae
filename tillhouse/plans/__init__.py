"""Batch jobs that read, transform and publish data. Each is safe to interrupt and rerun."""
