"""Learn and query discrete Bayesian networks on Apache Spark."""

__version__ = "0.1.0"
