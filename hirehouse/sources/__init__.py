"""Readers and writers: relational databases, dated Avro snapshots and Parquet tables."""
