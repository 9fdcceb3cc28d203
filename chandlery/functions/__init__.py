"""Scalar expression builders that take and return Spark SQL strings, all evaluated in the JVM."""
