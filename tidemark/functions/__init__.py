"""Scalar helpers with JVM string semantics and user functions registered for SQL."""
