"""Provider spending analysis and entity resolution."""
