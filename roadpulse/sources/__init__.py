"""Readers and writers: landed lines, processed datasets, the topic and JDBC tables."""
