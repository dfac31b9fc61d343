"""Structured Streaming jobs that update tables incrementally as files arrive in the landing directory.

Results can arrive months late and must never be dropped, so no job uses a watermark. Each job returns
its output table once the query terminates, and resumes from its checkpoint when restarted with the
same `output_dir`.
"""
