"""Operators that prepare text corpora for language-model training: duplicate removal, quality and
toxicity scores, source mixing and sequence packing."""
