"""Column expressions for timestamps, text, JSON and coordinates. All run inside the JVM."""
