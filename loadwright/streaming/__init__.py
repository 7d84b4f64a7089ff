"""Structured Streaming: the job service, continuous loads, and control topic and process log monitors."""
