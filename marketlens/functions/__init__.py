"""Column expressions. Each takes column names or SQL snippets and runs inside the JVM."""
