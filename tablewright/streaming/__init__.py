"""Streaming jobs that update results incrementally as files arrive.

Late data is never dropped, so these jobs use no watermark. Each job stores its checkpoint and tables in one output
directory. When restarted on that directory, it resumes where it stopped without losing or duplicating rows.
"""
