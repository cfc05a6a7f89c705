"""Structured Streaming jobs that monitor an input directory, the *inbox*, for new files.

Each job writes its result to ``output/table`` and its checkpoint to ``output/checkpoint``. When restarted
with the same ``output``, it resumes from the checkpoint without losing or duplicating input. By default
it processes the available files and returns the stored result; with a trigger interval in ``every``, such as
``"1 minute"``, it runs until stopped.
"""
