"""Structured Streaming jobs over the registrar feeds.

Sources are folders of Parquet files that grow as postings or events arrive;
each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped without losing or repeating input.
"""
