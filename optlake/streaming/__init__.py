"""Structured Streaming jobs: enriching quotes as they land, ingesting landed files into the
lake, and keeping partition completeness current.  Each keeps its progress in a checkpoint
folder, so a stopped stream resumes where it stopped with no file applied twice or skipped."""
