"""Jobs: each reads the tables of one data folder and returns a DataFrame.

Every job takes ``(spark, folder)`` so a scheduler can run it against any copy of
the tables; keyword parameters carry the analysis settings.
"""
