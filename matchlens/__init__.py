"""matchlens: match analytics for round-based team shooter replays on Apache Spark.

The library turns decoded replay events into kill, round and match records, keeps
them in a tagged record collection, and answers questions over that collection:
which weapons kill most, which side a map favours, whether better equipment wins,
how far teams walk, where deaths cluster and which loadouts recur among winners.

Every job is a plain function over DataFrames; Catalyst plans the work.
"""

__version__ = "0.1.0"
