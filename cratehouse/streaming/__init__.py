"""Streaming jobs that update tables from the live system and incoming files.

Sales can arrive arbitrarily late and all must be counted, so no job sets a watermark.
Each ``start_`` function takes a stream and a store and returns the running query. The corresponding
``run_`` function processes all available input in a directory, stops, and returns the table.
Restarting either on the same store resumes from its checkpoint.
"""
