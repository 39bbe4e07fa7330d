"""Column expressions for dates, money, text, JSON and vectors. All run inside the JVM."""
