"""Feature encoders that are fitted on the training set, saved, and applied to any port calls."""
