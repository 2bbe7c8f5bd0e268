"""Column expressions used by the jobs; all run inside Spark's JVM."""
