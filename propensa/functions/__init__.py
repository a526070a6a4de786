"""Column expressions for dates, client keys, product flags and scores. All run in the JVM."""
