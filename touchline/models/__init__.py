"""Models trained on the linked data: goal scoring, playing styles and match probabilities."""
