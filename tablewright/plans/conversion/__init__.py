"""Record conversion between CSV, JSON and XML."""
