"""Preparing text for language-model training: scoring, filtering, de-duplication, decontamination and packing."""
