"""Operators for preparing text corpora: language and quality labels, toxicity, near copies,
source mixing, chat formatting, token files and sequence packing."""
