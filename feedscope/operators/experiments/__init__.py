"""Analysis of A/A and A/B experiments."""
