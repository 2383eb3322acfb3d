"""Boosted-tree models of port-call durations: training, tuning, comparison and scoring."""
