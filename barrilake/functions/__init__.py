"""Column expressions, all evaluated in the JVM. Like Spark's built-ins, they accept columns or column names."""
