"""Scheduled jobs that read and write a warehouse. Each is safe to rerun after an interruption."""
