"""Preparing text corpora for language-model training: cleaning, de-duplication,
language identification, scoring, mixing, archives, chat formatting and sharding."""
