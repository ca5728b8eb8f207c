"""DataFrame -> DataFrame steps of payroll loading and bank reconciliation.

Every operator takes and returns DataFrames and handles many batches and files
at once: join keys and windows always include the batch or the file.
"""
