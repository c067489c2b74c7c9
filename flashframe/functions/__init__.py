"""Column expressions: every function here takes and returns ``pyspark.sql.Column``.

They run inside the JVM (whole-stage codegen where Spark supports it). Time parts are
computed from the instant in microseconds, so results are UTC whatever the session zone.
"""
