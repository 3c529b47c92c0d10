"""Output sinks for the jobs: stored tables and published JSON files."""
