"""Preparing web text for language-model training: archives, filters, duplicates, scoring and packing."""
