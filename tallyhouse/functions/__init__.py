"""Column expressions for the payment domain. All use built-in Spark functions and run in the JVM."""
