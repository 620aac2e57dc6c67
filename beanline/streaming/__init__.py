"""Structured Streaming versions of the event jobs. Each has a batch twin in ``beanline.plans``
that gives the same final result over the same rows."""
