"""Health survey pipelines: cleaning, exploration, study cohorts and baseline models."""
