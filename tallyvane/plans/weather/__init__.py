"""Weather observation pipelines: API response ingestion, storage, reports and models."""
