"""Continuous loads and live monitoring with Structured Streaming.

No job uses a watermark, because late-arriving rows must still be processed. Every micro-batch is
published with an idempotent write, so a stopped job resumes from its checkpoint and produces the
same result.
"""
