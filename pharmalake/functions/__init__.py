"""Column functions. All use built-in Spark expressions, so they run inside the JVM."""
