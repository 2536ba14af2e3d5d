"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each call processes the files added since the last call with the same ``store_dir``, in
micro-batches of at most ``files_per_batch`` files, and returns the resulting state. Late rows
are never dropped, so that state does not depend on batch boundaries or arrival order.
"""
