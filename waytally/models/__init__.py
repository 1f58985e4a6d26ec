"""Models trained on the message feed.

Predictive models train on all messages that arrived before the feed's last UTC day and return predictions for that day
alongside the actual outcomes, so every run is also a holdout evaluation.
"""
