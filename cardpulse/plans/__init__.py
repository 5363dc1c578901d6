"""End-to-end pipelines that compose operators to turn input tables into scores."""
