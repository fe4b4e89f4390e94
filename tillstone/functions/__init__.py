"""Column expressions built entirely from Spark built-in functions, so they run in the JVM."""
