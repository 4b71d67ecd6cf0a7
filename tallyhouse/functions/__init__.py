"""Column expressions with explicit null, case and rounding semantics. All of them run in the JVM."""
