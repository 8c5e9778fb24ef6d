"""Readers for raw syslog lines, counter samples and structured collector events."""
from netsift.sources.tables import read_collector_events, read_counter_samples, read_stored_lines, read_syslog, read_syslog_stream, read_template_notes

__all__ = ["read_collector_events", "read_counter_samples", "read_stored_lines", "read_syslog", "read_syslog_stream", "read_template_notes"]
