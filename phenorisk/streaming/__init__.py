"""Structured Streaming entry points that incrementally update stored tables as files arrive.

Each processes all new files, stops, and returns its table; if ``every`` is set, it keeps running at that trigger
interval instead. Progress is checkpointed in the store, so a later call with the same ``store_dir`` resumes.

Trap counts are entered weeks late and stations revise past days, so no event-time watermarks are used: no row is
dropped for being late, and the result does not depend on arrival order or batch boundaries.
"""
