"""cartlens: clickstream analytics for online shops on Apache Spark.

Ingests shop event files, cleans them against named quality rules, rolls them
up into sessions that stay correct when events arrive late, publishes funnel
and cart-abandonment reports, and trains and evaluates cart-abandonment
classifiers with Spark ML.
"""

__version__ = "0.1.0"
