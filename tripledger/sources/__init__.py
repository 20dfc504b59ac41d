"""Readers and writers: CSV deliveries, catalog tables and relational databases."""
