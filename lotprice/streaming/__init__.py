"""Structured Streaming jobs over the live feature feed.

``feed``   the feed's schema and reader, and complete feeds written for replay.
``keyed``  stateful steps: first deliveries, closed windows, running prices.
``jobs``   the live jobs (daily prices, late rows, running price, board...).
"""
