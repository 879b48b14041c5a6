"""Text-corpus preparation for training language models: extraction, filtering,
de-duplication, decontamination, mixing and formatting of documents."""
