"""Change tracking jobs: upserts, slowly changing dimensions, late-arriving data, backfills and erasure."""
