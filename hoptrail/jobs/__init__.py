"""End-to-end jobs: the enrichment and indexing services, backfill and scheduled catch-up."""
