"""Text encoders and helpers for embedding the distinct texts in a DataFrame."""
