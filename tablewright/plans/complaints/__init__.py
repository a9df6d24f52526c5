"""Consumer complaints pipelines: load flat CSV files into a star schema and analyze the raw text."""
