"""Jobs: each function takes (spark, data folder), reads the tables it needs
with their explicit schemas and returns the job's result DataFrame.

Jobs that write tables write to new folders below the shared checkpoint
folder and return what they wrote, read back.
"""
