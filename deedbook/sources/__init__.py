"""Readers and writers: input tables, landing folders, the warehouse, databases and CSV reports."""
