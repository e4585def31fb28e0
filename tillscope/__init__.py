"""Market growth, contribution and concentration analytics for monthly retail data, on Spark.

The data model has two fact tables. *Levels* are national sales per market, month and industry. *Rates* are
year-over-year growth percentages per market, month, state and industry. Levels are summed, rates are
averaged, and the two are never joined at row level.
"""

__version__ = "0.1.0"
