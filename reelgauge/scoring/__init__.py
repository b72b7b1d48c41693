"""Distributed batch inference: score each video against the rubric with a model."""
