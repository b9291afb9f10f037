"""Structured Streaming jobs: exact closed-bar streams, the watermark variant,
dead letters, the table loader and the line publisher."""
