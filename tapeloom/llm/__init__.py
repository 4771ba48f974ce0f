"""Preprocess web pages and chats into batches of token ids for language model training.

This package uses the library's shared helpers, but nothing else in the library depends on it.
"""
