"""Teacher backends that answer requests by running batch inference on the executors or replaying a log."""
