"""DataFrame operators: collection analyses, replay extraction, spatial and mining jobs."""
