"""Readers and writers: landed tables, lakehouse tables, JDBC and CSV seeds."""
