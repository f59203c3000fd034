"""Structured Streaming jobs.

Each job returns a `DataStreamWriter` with its sink and checkpoint configured. Pass it to
`runner.run_available_now` to process all available data and stop, or set a trigger and call
`start()` to keep it running.

Jobs that accept arbitrarily late trades can never evict entries from Spark's state store. They
therefore keep only one row per hour there, and persist larger state in tables.
"""
