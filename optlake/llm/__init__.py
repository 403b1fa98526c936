"""Text-corpus preparation for language-model training: licence scans, personal data, benchmark
decontamination, fingerprints, toxicity, byte-level BPE, deduplication and page extraction.

Every operator takes a DataFrame with an id column and a text column and returns a lazy
DataFrame. Other columns are ignored, whatever their names. A null text counts as an empty one.
"""
