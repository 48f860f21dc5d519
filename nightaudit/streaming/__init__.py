"""Streaming jobs that update tables incrementally. Each run resumes the last, processes available data and stops."""
