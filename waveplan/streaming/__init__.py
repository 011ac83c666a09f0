"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job reads a source table as a file stream. When restarted with the same `target`, it resumes where it stopped.
No job uses a watermark, because late records must not be dropped and duplicates must not be counted twice.
"""
