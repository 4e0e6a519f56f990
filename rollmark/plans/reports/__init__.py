"""Mart reports on the extent and distribution of suppression, and whether it biases the overall proficiency rate."""
