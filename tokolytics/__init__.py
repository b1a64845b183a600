"""tokolytics: order analytics for marketplace order exports on Apache Spark.

The library takes a raw, all-text order export through cleaning, validation and a
star schema with a many-to-many category bridge, answers descriptive and diagnostic
questions on status, cancellation, returns, payment, regions, categories and shipping,
and builds small pre-aggregated marts.  Everything is expressed with DataFrame
operations so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
