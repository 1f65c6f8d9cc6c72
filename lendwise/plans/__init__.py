"""Jobs: each reads the loan tables from a folder and composes operators.

A job takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet``
files, and returns a DataFrame. Jobs that write (stores, reports, quarantine
tables) write under a fresh folder inside the session's shared checkpoint
folder, so a rerun never overwrites the data it reads.
"""
