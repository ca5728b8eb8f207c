"""Readers and writers: stored tables, landed workbooks and statement text."""
