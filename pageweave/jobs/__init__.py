"""Job entry points that read from input paths and write to output paths.

A job raises an exception on failure. Its output directory is published only once it is complete.
"""
