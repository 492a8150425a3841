"""Readers and writers: input tables, landed CSV snapshots, warehouse layers, JDBC."""
