"""Brute-force reference implementations of the jobs, independent of the library and of Spark."""
