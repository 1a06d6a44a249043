"""Incremental jobs on Structured Streaming: text bronze, first-arrival silver, quarantine and
running gold aggregates. Every run drains what is available and stops (``availableNow``); state
and progress live in checkpoints, so a rerun or a restart continues where the last one ended."""
