"""The streaming jobs, each run until all available input is processed."""
