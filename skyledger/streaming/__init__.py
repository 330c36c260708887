"""Structured Streaming jobs over a drop folder's file listing."""
