"""Card fraud analytics on Spark: behavioural features, a gradient-boosted tree model and supporting jobs."""

__version__ = "0.2.0"
