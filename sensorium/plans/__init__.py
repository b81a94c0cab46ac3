"""Batch jobs that write tables: archives, keyed metric tables and the average table."""
