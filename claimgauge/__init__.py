"""Average-bill monitoring and planning for health-insurance claims, on Apache Spark.

The average bill is the cost of claims divided by the number of distinct *pairs*, where a pair is one
patient at one clinic. Every job is a function that takes a Spark session and the source table directory.
"""

from claimgauge.settings import Inflation, Settings

__all__ = ["Inflation", "Settings"]
