"""Classifier families that are tuned and compared in a study."""
