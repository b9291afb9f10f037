"""Readers and writers. Every reader declares its schema."""

from barforge.sources.tables import (
    read_feed_pollers, read_feed_responses, read_quote_lines, read_quote_records,
    read_lines, read_served_bars, read_table, read_text_lines, read_topic_records,
    stream_quote_records, stream_text_lines, stream_topic_records,
)
from barforge.sources.sinks import write_bars, write_dead_letters, write_records, write_table

__all__ = [
    "read_feed_pollers", "read_feed_responses", "read_quote_lines", "read_quote_records",
    "read_lines", "read_served_bars", "read_table", "read_text_lines", "read_topic_records",
    "stream_quote_records", "stream_text_lines", "stream_topic_records",
    "write_bars", "write_dead_letters", "write_records", "write_table",
]
