"""Column expressions for timestamps, money, strings, keys and pages. All run inside the JVM."""
