"""Readers and writers: raw and cleaned zones, the file warehouse, JDBC tables."""
