"""tillflow: retail point-of-sale analytics on Spark.

Loads raw transactions (landed CSV files, a staging database table or a raw
warehouse table), cleans them into exact types, publishes a clean table and a
star schema, and computes sales reports on top. Every step is a DataFrame
function built from Spark's own operators, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
