"""Structured Streaming jobs. Each job keeps late-arriving rows and resumes exactly where it stopped."""
