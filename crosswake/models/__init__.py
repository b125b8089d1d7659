"""Models trained on signal history."""
