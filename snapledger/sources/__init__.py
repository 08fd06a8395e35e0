"""Readers and writers: input tables, landing folders, CSV bodies, events, the table store and JDBC."""
