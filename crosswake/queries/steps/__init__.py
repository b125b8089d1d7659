"""Individual steps of the daily, weekly and publish jobs, exposed as standalone queries.

Use these to find which step dropped a coin from a snapshot or a signal from a mart.
They call the same operators as the jobs do.
"""
