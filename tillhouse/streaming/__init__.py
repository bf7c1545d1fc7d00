"""Structured Streaming jobs that update tables as loads arrive, instead of once a day.

Rows can arrive weeks late and must not be dropped, so the jobs use no watermarks: late rows
update the stored result. Every job can be stopped at any point and resumed.
"""
