"""End-to-end loads: extraction, staging, merging, appending, backfill and restart."""
