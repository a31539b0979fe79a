"""Batch jobs and reports, grouped by domain. Each ``sql`` module holds their DuckDB equivalents."""
