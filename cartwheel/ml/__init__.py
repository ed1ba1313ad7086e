"""Feature encoding, model fitting, tuning and evaluation on top of ``pyspark.ml``."""
