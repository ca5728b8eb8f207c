"""End-to-end jobs: each reads a folder of tables and returns one DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults a monthly run uses.  Nothing is collected: the caller decides
whether to show, write or count the result.
"""
