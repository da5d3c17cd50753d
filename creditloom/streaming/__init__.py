"""Structured Streaming versions of the monthly batch jobs.

Rows can arrive months late and must not be dropped, so no stream uses a watermark. State is kept per
customer, loan, application or model month, and the results don't depend on arrival order or restarts.
"""
