"""tallyspark: Spark-native jobs for sensor readings, text, nested JSON and rank statistics.

Every public function takes and returns Spark DataFrames (or starts a Structured
Streaming query), so Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
