"""Streaming jobs that incrementally update tables as new files arrive.

Rows can arrive months late, so no stream uses a watermark. Each call processes the available files
and returns the table; calling it again with the same output directory resumes where it left off.
"""
