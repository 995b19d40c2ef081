"""Readers and writers: Parquet tables, language folders, text reports and updatable tables."""
