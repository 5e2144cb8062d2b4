"""Structured Streaming versions of the quote jobs.

Every exchange topic is its own source with its own event-time watermark; the
sources are unioned, so the slowest feed sets the pace. A quote is late when it
reaches the broker more than ``lateness`` minutes after the end of its window;
that rule is applied explicitly, so results do not depend on how records are cut
into micro-batches. The Spark watermark (lateness plus one window) only bounds
state: for records that arrive in broker-time order, and whose broker time is not
earlier than their quote time, it never drops a quote the rule keeps.
"""
