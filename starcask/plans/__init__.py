"""Load jobs: sources to staging, staging to the star schema, and incremental merges."""
