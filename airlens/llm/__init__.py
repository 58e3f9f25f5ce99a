"""Text and vector operators for preparing training corpora at scale."""
