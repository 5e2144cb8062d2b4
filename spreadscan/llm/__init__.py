"""Text corpus preparation: near-duplicates, decontamination, language, quality, toxicity, mixing, token files."""
