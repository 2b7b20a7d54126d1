"""Structured Streaming jobs for the study.

Each job processes all available input and stops. Rerunning it with the same ``out_dir`` resumes from its
checkpoint. Uploads can arrive weeks late, so the jobs use no watermarks and never drop late records.
"""
