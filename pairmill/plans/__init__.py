"""End-to-end jobs that compose operators, write results and report metrics."""
