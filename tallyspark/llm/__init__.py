"""Operators that prepare document and conversation tables for training language models."""
