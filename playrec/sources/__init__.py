"""Readers and writers: tables, landed topics, JSON lines and JDBC."""
