"""Structured Streaming jobs that incrementally update stored tables as files arrive.

The jobs reuse the batch operators unchanged. They set no watermark because rows can arrive months
late and must still be processed.
"""
