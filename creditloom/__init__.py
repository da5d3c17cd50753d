"""Monthly credit-risk data mart, default models and model monitoring on Apache Spark."""
