"""Readers and writers: CSV, workbooks, databases, stored tables and published reports."""
