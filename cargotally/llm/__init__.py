"""Preparing text corpora for language-model training: deduplication, privacy, quality,
toxicity, tokenization and mixing, each as a Spark job over a table of documents."""
