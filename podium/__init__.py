"""podium: a Spark-native data lake for athlete results.

Landed CSV files become bronze Parquet, bronze becomes cleaned and
de-duplicated silver, and silver becomes gold averages. Around that core
the package holds the analytics, audits, database and message jobs that
run over the same tables, batch and streaming, all as DataFrame plans.
"""

__version__ = "0.1.0"
