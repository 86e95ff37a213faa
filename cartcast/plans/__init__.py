"""Batch jobs that combine operators and models and write their results to an output directory."""
