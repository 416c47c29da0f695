"""Structured Streaming jobs that keep reports current as order data arrives."""
