"""Column expressions for cleaning text, numbers and months. All run in the JVM, without Python UDFs."""
