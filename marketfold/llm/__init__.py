"""Preparing text for training language models: filters, duplicate removal,
decontamination, extraction, token counts and packing."""
