"""Training-data preparation on Spark: cleaning, de-duplication, safety and tokenizing of text corpora."""
