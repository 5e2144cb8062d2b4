"""Readers and writers: input tables, topic store, lake, JDBC, CSV lookups, REST API."""
