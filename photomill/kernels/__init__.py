"""Small numpy helpers that run inside Spark tasks, on one Arrow batch at a time."""
