"""Pipelines and jobs composed from the operators."""
