"""Batch jobs that compose operators and models to transform inputs and write output tables."""
