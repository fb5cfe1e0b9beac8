"""Text corpus preparation for language-model training: filtering, deduplication, scans, tokenization and archives."""
