"""Weather, insect phenology and orchard pest risk on Apache Spark."""

__version__ = "0.1.0"
