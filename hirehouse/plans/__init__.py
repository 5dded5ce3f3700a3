"""The star schema and the jobs that load it: export, store load, refresh and hourly append."""
