"""Data input and output: feeds, sinks, versioned tables and temporary storage."""
