"""People registry loading, statistics and entity resolution."""
