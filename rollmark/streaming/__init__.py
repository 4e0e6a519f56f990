"""Structured Streaming jobs that incrementally update a warehouse as files arrive.

No stream uses a watermark, because late results and revisions must never be dropped. Each stream resumes from its
checkpoint and writes every micro-batch under a unique label, which makes retries idempotent.
"""
