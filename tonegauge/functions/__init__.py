"""Column expressions. All run in the JVM and propagate nulls unless documented otherwise."""
