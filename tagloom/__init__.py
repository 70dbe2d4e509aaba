"""tagloom: user profiling for an online shop, built on Spark DataFrames.

From raw user records, stored search-result pages and a collected action log it
builds clean user, product, title-word and action tables, tags every user with
their top personas, consumption tier and preferred visiting time, and publishes
the results to folders and databases.
"""

__all__ = ["rules", "schemas", "session"]
