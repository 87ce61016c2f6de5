"""DataFrame operators: keys and loads, ingest, dimensions, facts, quality and analytics."""
