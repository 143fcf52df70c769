"""Structured Streaming jobs. Each stores its checkpoint and tables under one root folder and resumes from there."""
