"""Structured Streaming jobs over the app event topic and the upload endpoints.

* :mod:`source`   -- the event stream (Kafka, or files for replays and tests)
* :mod:`counters` -- running launch, error and page-visit totals
* :mod:`archive`  -- the raw message archive by kind and arrival minute
* :mod:`landing`  -- normalized uploads landed by arrival day
"""
