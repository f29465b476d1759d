"""Readers and writers: landed CSV files, tables, result stores."""
