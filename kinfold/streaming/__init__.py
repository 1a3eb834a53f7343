"""Structured Streaming jobs. Each resumes from its checkpoint in ``output_dir`` and processes all available files."""
