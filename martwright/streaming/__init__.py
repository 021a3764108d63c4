"""Structured Streaming jobs that incrementally update tables from incoming files.

Each `update_...` function processes the files added to its landing folder since its checkpoint, stops, and
returns the table; schedule it to match the freshness you need. Each `stream_...` job replays a stored input
through one of them. No job uses a watermark, so late data is never dropped.

A target's tables record the last batch committed from the checkpoint stored alongside them, and a stream with
any other checkpoint fails. To start over, use a new target.
"""
