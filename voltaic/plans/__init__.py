"""Whole jobs and the named queries that run them against a folder of tables."""
