"""Runnable jobs.  Each job takes a Spark session and the folder holding the
tables and returns its result as a DataFrame; sinks are optional arguments."""
