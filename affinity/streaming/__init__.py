"""Results kept current from streams of arriving log files."""
