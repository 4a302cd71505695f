"""Column expressions for parsing and cleaning manually entered values. All run in the JVM."""
