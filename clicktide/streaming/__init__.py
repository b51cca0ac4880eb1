"""Building blocks of Structured Streaming jobs: event time, cross-batch state and timers."""
