"""DataFrame -> DataFrame building blocks of the ingest and its reports."""
