"""Measure model-human agreement and inter-rater agreement."""
