"""Readers and writers for text folders, TSV files, Parquet deliveries and persisted tables."""
