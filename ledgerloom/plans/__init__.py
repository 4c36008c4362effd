"""Jobs that load and maintain the data lake: ingestion, Silver, Gold, backfills, nightly loads and merges."""
