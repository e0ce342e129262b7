"""Scheduled jobs that combine operators with persisted state and are safe to rerun after an interruption."""
