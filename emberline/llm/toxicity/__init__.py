"""Toxicity scoring with a weighted finite-state grammar and a lexicon learned from labeled data."""
