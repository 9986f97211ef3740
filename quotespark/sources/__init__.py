"""Readers for landed data and stored tables, and the JDBC connector."""
