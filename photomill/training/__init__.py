"""Data-parallel training of linear heads and the convolutional network."""
