"""Readers and writers of stored tables, feeds and reports."""
