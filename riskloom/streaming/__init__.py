"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive days late and must still be processed, so none of the jobs sets a watermark.
Restarting a job with the same ``work_dir`` resumes from its checkpoint.
"""
