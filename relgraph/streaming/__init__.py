"""Structured Streaming jobs that keep graph tables current as events arrive."""
