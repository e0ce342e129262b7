"""Readers and writers: input tables, stored results, seed files and the session catalog."""
