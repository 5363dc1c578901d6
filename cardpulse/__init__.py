"""CardPulse: customer scoring for card issuers on Apache Spark.

Uses card transactions and marketing logs to predict life events, score customer value, recommend
products and measure the performance of the resulting campaigns.
"""

__version__ = "0.1.0"
