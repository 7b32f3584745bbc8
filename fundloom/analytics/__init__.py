"""Reports and models, implemented as functions that take cleaned DataFrames and return a DataFrame.

Inputs come from `market.MarketData` or the warehouse and have one row per key. Small summaries
are sorted for display. Results that grow with the data are left unsorted, since a global sort
requires a shuffle that most consumers do not need.
"""
