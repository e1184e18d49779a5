"""Readers and writers: raw tables, landed CSV files, stored tables, models, JSON."""
