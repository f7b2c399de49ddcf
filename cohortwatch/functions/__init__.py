"""Column expressions. Everything here runs in the JVM, row by row, without a shuffle."""
