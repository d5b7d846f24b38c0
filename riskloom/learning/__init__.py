"""Data-parallel training and scoring of the feed-forward classifier."""
