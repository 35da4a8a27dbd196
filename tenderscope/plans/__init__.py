"""Runnable jobs over a folder of stored tables.

Every job takes ``(spark, location)`` plus optional settings, reads the
tables it needs with their declared schemas and returns a DataFrame. Jobs that
maintain state also have a ``run_*`` form that writes the new tables to an
output folder.
"""
