"""Operators that prepare text corpora for training: mixing, search, sharding, extraction,
near-duplicate joins, token counts, token files, toxicity, revisits and decontamination."""
