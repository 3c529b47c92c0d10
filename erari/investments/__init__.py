"""Investment projects pipeline: transforms the source's index and detail JSON into portal project documents."""
