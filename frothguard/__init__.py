"""frothguard: risk analytics for flotation-plant sensor data on Apache Spark.

Raw historian exports are rolled up into an hourly modelling table, profiled,
scored by cross-validated classifiers, audited for late labels and faulty
sensors, and refined with rolling features and per-segment thresholds. Every
job is a DataFrame or MLlib plan, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
