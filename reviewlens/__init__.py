"""reviewlens: Spark-native analytics for customer-review exports.

The library turns raw review exports (CSV files, line tables or already split
records) into a typed, de-duplicated review table and answers volume, variety,
veracity and velocity questions over it.  Every operator is a lazy function from
DataFrame to DataFrame (or Column to Column) built from Spark's own functions, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
