"""Column expressions over aligned array columns. Everything here builds a
``pyspark.sql.Column`` and runs inside the JVM; nothing triggers a job."""
