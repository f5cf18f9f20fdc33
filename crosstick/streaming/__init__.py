"""Speed layer: Structured Streaming jobs that incrementally update keyed tables.

Every table reflects all messages processed so far, including open windows. Jobs write without
waiting for a watermark; watermarks only control state eviction.
"""
