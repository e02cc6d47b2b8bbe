"""Jobs: each reads the stored tables of a data folder and runs one report or edit.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the tables,
plus keyword parameters with the defaults of the standard report pack.
"""
