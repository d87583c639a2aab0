"""Structured Streaming versions of the enrolment jobs."""
