"""Structured Streaming jobs over arriving shard files.

Every job reads a folder of files with a declared schema; the stream's
checkpoint records which files were processed, so a restart resumes where
the last run stopped and each file is read once. Sinks are written so that
replaying a micro-batch after a failure leaves the result unchanged.
"""
