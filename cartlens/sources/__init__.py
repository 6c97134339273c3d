"""Reading raw data and landing files, and publishing stored tables."""
