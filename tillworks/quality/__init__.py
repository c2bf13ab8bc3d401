"""Data tests, which return failing rows, and metric checks, which gate a job's stages."""
