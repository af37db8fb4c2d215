"""Tables updated incrementally by Structured Streaming as new files arrive.

Late data is never dropped, and the final table contents do not depend on micro-batch boundaries,
arrival order or restarts.
"""
