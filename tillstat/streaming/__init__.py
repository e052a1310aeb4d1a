"""Structured Streaming jobs over the till feed.

Every job reads the feed with the file stream source, processes each
micro-batch with ``foreachBatch`` (or a stateful streaming aggregate), keeps
its progress in a checkpoint folder, and writes only to folders named by the
micro-batch, so a restart resumes after the last committed batch and a
replayed batch rewrites the same output.
"""
