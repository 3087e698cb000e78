"""DataFrame -> DataFrame operators of offer curation, loading, reporting and alerting."""
