"""Preparing text for language-model training: near-duplicate joins, language
identification, decontamination, web archives, language-model scores, chat
formatting, pseudonyms, vector search, tokenizing and token files."""
