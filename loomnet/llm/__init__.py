"""Operators for preparing language-model training data: de-duplication, filtering,
language and quality classification, decontamination and tokenization of documents."""
