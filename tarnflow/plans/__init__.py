"""Batch jobs that move events between the outbox, topics and data lake zones."""
