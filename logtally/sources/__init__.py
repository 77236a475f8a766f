"""Readers: topic archives and live topics, line files, replayable streams."""
