"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or web pages;
``queries`` applies them to a folder of tables with production settings.
"""
