"""Feature standardization, k-means, scoring, and model evaluation and comparison."""
