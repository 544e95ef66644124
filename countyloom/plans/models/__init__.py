"""Machine learning models trained on the collected places and programs."""
