"""Structured Streaming jobs: result lines parsed as they arrive, team
records kept current, and scoring requests answered as they arrive. Every
query keeps a checkpoint, so a restart resumes without loss or repeats."""
