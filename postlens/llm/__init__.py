"""Training-data preparation: filters, near-duplicate detection, extraction,
tokenization, sharding and mixing over large text tables."""
